"""Names and standard notices of common licences, as (label, published text) pairs."""

# Every exact occurrence of these phrases is counted.
BASE_PHRASES = (
    ("mit", "under the MIT license"),
    ("apache-2", "Apache License, Version 2"),
    ("cc-by-nc", "CC BY-NC"),
)

_GNU_NOTICE = """is free software: you can redistribute it and/or modify it under the terms of the GNU {name} Public
License as published by the Free Software Foundation, either version {version} of the License, or (at your option)
any later version."""

_GNU_LICENSES = (
    ("gpl", "General", ("2", "3")),
    ("lgpl", "Lesser General", ("2.1", "3")),
    ("agpl", "Affero General", ("3",)),
)

_CREATIVE_COMMONS = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)

_BSD_TWO_CLAUSES = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the
above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
materials provided with the distribution."""

_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN
ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_MIT_OPENING = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction"""

_MIT = (
    f"""{_MIT_OPENING}, including without limitation the rights to use, copy, modify, merge, publish, distribute,
    sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so,
    subject to the following conditions:""",
    """The above copyright notice and this permission notice shall be included in all copies or substantial portions
    of the Software.""",
    """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED
    TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
    AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
    CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS
    IN THE SOFTWARE.""",
)

_APACHE = (
    """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
    with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0""",
    """Unless required by applicable law or agreed to in writing, software distributed under the License is
    distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the
    License for the specific language governing permissions and limitations under the License.""",
)

_ISC = (
    """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
    granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING
    ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
    DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS,
    WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE
    USE OR PERFORMANCE OF THIS SOFTWARE.""",
)

_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at"""


def _expand_templates(label: str, paragraphs: tuple[str, ...]) -> list[tuple[str, str]]:
    """Return one template for the full licence and one per paragraph, since paragraphs are also quoted alone."""
    grant, *other_paragraphs = paragraphs
    return [
        (label, template)
        for template in (" ".join(paragraphs), *other_paragraphs, grant)
    ]


# Prefixes that identify a licence but end mid-sentence. Their coverage is reported relative to the full licence.
OPENING_TEMPLATES = (("mit", _MIT_OPENING),)

TEMPLATES = (
    ("all-rights-reserved", "All rights reserved"),
    *_expand_templates("apache-2", _APACHE),
    ("apache-2", "Apache License 2.0"),
    ("apache-2", "SPDX-License-Identifier: Apache-2.0"),
    # The disclaimer alone does not distinguish the 2-clause and 3-clause variants.
    ("bsd", _BSD_DISCLAIMER),
    ("bsd-2-clause", f"{_BSD_TWO_CLAUSES} {_BSD_DISCLAIMER}"),
    ("bsd-2-clause", _BSD_TWO_CLAUSES),
    ("bsd-2-clause", "BSD 2-Clause"),
    ("bsd-3-clause", f"{_BSD_TWO_CLAUSES} {_BSD_THIRD_CLAUSE} {_BSD_DISCLAIMER}"),
    ("bsd-3-clause", f"{_BSD_TWO_CLAUSES} {_BSD_THIRD_CLAUSE}"),
    ("bsd-3-clause", "BSD 3-Clause"),
    ("cc0", "CC0 1.0 Universal"),
    *_expand_templates("isc", _ISC),
    *_expand_templates("mit", _MIT),
    ("mit", "SPDX-License-Identifier: MIT"),
    ("mpl-2", _MOZILLA),
    ("mpl-2", "Mozilla Public License Version 2.0"),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    *(
        (f"cc-{abbreviation.lower()}", template)
        for abbreviation, name in _CREATIVE_COMMONS
        for template in (
            f"CC {abbreviation} 3.0",
            f"CC {abbreviation} 4.0",
            f"Creative Commons {name}",
        )
    ),
    *((label, f"GNU {name} Public License") for label, name, _ in _GNU_LICENSES),
    *(
        (f"{label}-{version}", template.format(label=label, name=name, version=version))
        for label, name, versions in _GNU_LICENSES
        for version in versions
        for template in (
            _GNU_NOTICE,
            "GNU {name} Public License, version {version}",
            "SPDX-License-Identifier: {label}-{version}",
        )
    ),
)
