import random
import re

from hypothesis import given
from hypothesis import strategies as st

from tests.compare import assert_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_ordered_values, documents, prose
from weirhouse.llm.license_templates import TEMPLATES
from weirhouse.llm.licenses import scan_licenses
from weirhouse.llm.queries import license_scan
from weirhouse.llm.suffix_automaton import SuffixAutomaton

TOKENS = st.lists(st.integers(0, 2), max_size=12)
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


@given(st.lists(TOKENS, max_size=4), TOKENS)
def test_automaton_finds_same_maximal_matches_as_brute_force(sequences, tokens):
    expected = set()
    for sequence_id, sequence in enumerate(sequences):
        for start, offset in (
            (start, offset)
            for start in range(len(tokens))
            for offset in range(len(sequence))
        ):
            length = [
                *(
                    left == right
                    for left, right in zip(tokens[start:], sequence[offset:])
                ),
                False,
            ].index(False)
            if length >= 2 and not (
                start and offset and tokens[start - 1] == sequence[offset - 1]
            ):
                expected.add((start, length, sequence_id, offset))
    assert sorted(SuffixAutomaton(sequences).maximal_matches(tokens, 2)) == sorted(
        expected
    )


def reference_findings(text: str | None) -> tuple:
    words = [
        word.decode()
        for word in re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())
    ]
    matches = [
        (start, label)
        for phrase, label in PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_phrase_detection_matches_brute_force_reference(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        "under the ",
        "MIT ",
        "License, ",
        "Apache license ",
        "Version 2.0",
        "CC-",
        "by_",
        "nc\n",
        "é",
        " ",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "cc by",
        "nc",
        *("".join(rng.choices(fragments, k=150)) for _ in range(150)),
    ]
    documents(spark, texts).coalesce(1).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = [(n, *reference_findings(text)) for n, text in enumerate(texts)]
    assert sum(row[2] for row in expected) > 50
    assert_rows(license_scan(spark, str(tmp_path)).drop("labels", "score"), expected)


def test_distinguishes_similar_license_templates(spark):
    docs = documents(
        spark,
        [
            f"{prose(n, 30)} {template} {prose(n, 10)}"
            for n, (_, template) in enumerate(TEMPLATES)
        ],
    )
    spans_per_doc = collect_ordered_values(scan_licenses(docs), "spans")
    matches = [
        [(span["label"], span["start"], span["coverage"]) for span in spans]
        for spans in spans_per_doc
    ]
    assert matches == [[(label, 30, 1.0)] for label, _ in TEMPLATES]


def test_chains_matches_across_edits_but_not_large_gaps_or_reordering(spark):
    words = dict(TEMPLATES)["isc"].split()
    prefix = " ".join(words[:16])
    suffix = " ".join(words[17:])
    texts = [
        f"{prefix} by Example Ltd. {suffix}",
        f"{prefix} {prose(1)} {suffix}",
        f"{suffix} {prefix}",
        prefix,
    ]
    edited_spans, *other_spans = collect_ordered_values(
        scan_licenses(documents(spark, texts)), "spans"
    )
    assert [
        (span["label"], span["start"], span["end"], span["matched"])
        for span in edited_spans
    ] == [("isc", 0, 36, 33)]
    assert other_spans == [[], [], []]


def test_detects_partial_license_text_with_proportional_coverage(spark):
    opening = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
    associated documentation files (the "Software"), to deal in the Software without restriction"""
    remainder = """including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense,
    and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to
    the following conditions: The above copyright notice and this permission notice shall be included in all copies or
    substantial portions of the Software. The software is provided "as is", without warranty of any kind, express or
    implied, including but not limited to the warranties of merchantability, fitness for a particular purpose and
    noninfringement. In no event shall the authors or copyright holders be liable for any claim, damages or other
    liability, whether in an action of contract, tort or otherwise, arising from, out of or in connection with the
    software or the use or other dealings in the software."""
    spans_per_doc = collect_ordered_values(
        scan_licenses(
            documents(spark, [f"{opening}, {remainder}", remainder, opening])
        ),
        "spans",
    )
    matches = [
        [(span["label"], span["matched"], span["coverage"]) for span in spans]
        for spans in spans_per_doc
    ]
    assert matches == [
        [("mit", word_count, word_count / 163)] for word_count in (163, 134, 29)
    ]


def test_detects_standalone_disclaimers(spark):
    disclaimers = {
        "apache-2": """Unless required by applicable law or agreed to in writing, software distributed under the License
        is distributed on an "as is" basis, without warranties or conditions of any kind, either express or implied.""",
        "isc": """The software is provided "as is" and the author disclaims all warranties with regard to this software
        including all implied warranties of merchantability and fitness. In no event shall the author be liable for any
        special, direct, indirect, or consequential damages or any damages whatsoever resulting from loss of use, data
        or profits, whether in an action of contract, negligence or other tortious action""",
        "bsd": """This software is provided by the regents and contributors "as is" and any express or implied
        warranties, including, but not limited to, the implied warranties of merchantability and fitness for a
        particular purpose are disclaimed. In no event shall the regents or contributors be liable for any direct,
        indirect, incidental, special, exemplary, or consequential damages (including, but not limited to, procurement
        of substitute goods or services; loss of use, data, or profits; or business interruption) however caused and on
        any theory of liability, whether in contract, strict liability, or tort""",
    }
    spans_per_doc = collect_ordered_values(
        scan_licenses(documents(spark, disclaimers.values())), "spans"
    )
    assert [[span["label"] for span in spans] for spans in spans_per_doc] == [
        [label] for label in disclaimers
    ]
