"""Parse an HTML page into DOM branches and the text blocks they contain.

A *branch* is a container such as `div` or `ul`, or any block with a class or id. Plain paragraphs, headings and
list items belong to the enclosing branch. Malformed markup is parsed leniently and never raises.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

import xxhash

# Roles inferred from markup. An inset is a list, table or figure with no class or id, typical of authored content.
ORDINARY, FURNITURE, ARTICLE, MAIN, INSET = range(5)

# Tag names grouped by HTML layout behaviour.
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_TEXT_BLOCKS = _HEADINGS | {
    "address",
    "blockquote",
    "caption",
    "dd",
    "dt",
    "figcaption",
    "li",
    "p",
    "pre",
    "summary",
}
_INSETS = {"dl", "figure", "ol", "table", "td", "th", "tr", "ul"}
_CONTAINERS = _INSETS | set(
    "article aside center details dialog div fieldset footer form header hgroup main menu nav section".split()
)
_BLOCKS = _TEXT_BLOCKS | _CONTAINERS
_BREAKS = {"br", "hr"}
_UNSCOPED_TAGS = set(
    "area base body col embed head html img input link meta param source track wbr".split()
)
_IMPLICITLY_CLOSED_BY = {
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "p": _BLOCKS,
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Tags, and keywords in class names, ids and ARIA roles, that indicate boilerplate.
_BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer form menu nav object select svg template video".split()
)
_BOILERPLATE_WORDS = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination popup "
    "promo related replies share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)

_MARKUP = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</\1\s*>|\Z)
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+)(?:>|\Z)
      | [!?/][^>]*+(?:>|\Z)
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# Modifier classes such as "has-comments" or "tag-social" describe an element without identifying its role.
_QUALIFIER = re.compile(r"(?<!\S)(?:has|is|no|with|tag|category)[-_]\S*")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_CHAR_REF = re.compile("&#[0-9]{100,};?")


def signed_hash(text: str, seed: int = 0) -> int:
    return xxhash.xxh3_64_intdigest(text.encode(), seed % (1 << 64)) - (1 << 63)


@dataclass
class Branch:
    """A DOM branch. `key` hashes the host and the path from the root, so it is stable across the host's pages."""

    key: int
    parent: int
    role: int = ORDINARY
    in_article: bool = False
    style: list[str] = field(default_factory=list)
    siblings: dict[str, int] = field(default_factory=dict)
    link_chars: int = 0


def _classify_element(
    tag: str, attributes: str, in_article: bool
) -> tuple[list[str], int]:
    """Return the words in an element's class, id and ARIA role, without digits, and its inferred role."""
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(attrs.get(name, "") for name in ("class", "id", "role"))
    words = sorted(
        {word.lower() for word in _NAME_WORD.findall(_QUALIFIER.sub("", names))}
    )
    is_hidden = "hidden" in attrs or _HIDDEN_STYLE.search(attrs.get("style", ""))
    is_page_header = (tag == "header" or "header" in words) and not in_article
    if (
        is_hidden
        or is_page_header
        or tag in _BOILERPLATE_TAGS
        or not _BOILERPLATE_WORDS.isdisjoint(words)
    ):
        return words, FURNITURE
    if tag in _INSETS and not words:
        return words, INSET
    return words, (
        ARTICLE
        if tag == "article"
        else MAIN if "main" in (tag, attrs.get("role")) else ORDINARY
    )


class Outline:
    """A parsed page: `branches` (parents first), ordered text `blocks`, and each block's branch index in `owners`."""

    def __init__(self, html: str, host: str):
        self.branches = [Branch(signed_hash(host), parent=-1)]
        self.blocks: list[str] = []
        self.owners: list[int] = []
        # Stack of open elements as (tag, nearest block tag, branch index).
        self._open = [("", "", 0)]
        self._depths: Counter[str] = Counter()
        self._pending: list[str] = []

        parts = _MARKUP.split(html)
        self._add_text(parts[0])
        for closing, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if tag and (tag := tag.lower()) not in _UNSCOPED_TAGS:
                if tag in _BREAKS:
                    self._pending.append(" ")
                elif closing:
                    self._end(tag)
                else:
                    self._start(tag, attributes)
            if text:
                self._add_text(text)
        self._end_block()

    @property
    def shape(self) -> list[tuple[int, int, int, bool]]:
        """Each branch's key, parent index and role, and whether it directly contains an `h1`."""
        return [
            (branch.key, branch.parent, branch.role, "h1" in branch.style)
            for branch in self.branches
        ]

    @property
    def layout(self) -> int:
        """A hash of `shape`, shared by pages with the same host and structure."""
        return signed_hash(repr(self.shape))

    def _add_text(self, text: str) -> None:
        self._pending.append(
            unescape(_OVERLONG_CHAR_REF.sub("�", text)) if "&" in text else text
        )
        if self._depths["a"]:
            self.branches[self._open[-1][2]].link_chars += len(
                self._pending[-1].strip()
            )

    def _end_block(self) -> None:
        if block := " ".join("".join(self._pending).split()):
            self.blocks.append(block)
            self.owners.append(self._open[-1][2])
        self._pending.clear()

    def _start(self, tag: str, attributes: str) -> None:
        while tag in _IMPLICITLY_CLOSED_BY.get(self._open[-1][1], ()):
            self._end(self._open[-1][1])
        _, block_tag, branch_idx = self._open[-1]
        parent = self.branches[branch_idx]
        is_plain = (
            not attributes and tag not in _CONTAINERS and tag not in _BOILERPLATE_TAGS
        )
        words, role = (
            ([], ORDINARY)
            if is_plain
            else _classify_element(tag, attributes, parent.in_article)
        )
        is_branch = (
            role
            or tag in _CONTAINERS
            or (words and tag in _TEXT_BLOCKS and tag not in _HEADINGS)
        )
        signature = " ".join([tag, str(role), *words]) if is_branch else tag
        if is_branch or tag in _BLOCKS:
            self._end_block()
            if parent.style[-1:] != [signature]:
                parent.style.append(signature)
        if is_branch:
            sibling_idx = parent.siblings[signature] = parent.siblings.get(
                signature, 0
            ) + (tag in _CONTAINERS)
            key = signed_hash(f"{signature} {sibling_idx}", parent.key)
            self.branches.append(
                Branch(key, branch_idx, role, parent.in_article or role == ARTICLE)
            )
            branch_idx = len(self.branches) - 1
        if tag in _BLOCKS or not attributes.endswith("/"):
            self._open.append((tag, tag if tag in _BLOCKS else block_tag, branch_idx))
            self._depths[tag] += 1

    def _end(self, tag: str) -> None:
        if tag in _BLOCKS:
            self._end_block()
        while self._depths[tag]:
            innermost_tag, _, branch_idx = self._open[-1]
            if (
                innermost_tag in _BLOCKS
                and tag not in _BLOCKS
                and tag not in _BOILERPLATE_TAGS
                and tag != "a"
            ):
                return
            if branch_idx != self._open[-2][2]:
                self._end_block()
            self._open.pop()
            self._depths[innermost_tag] -= 1
            if innermost_tag == tag:
                return
