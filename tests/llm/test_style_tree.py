import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import collect_ordered_values, prose
from weirhouse.llm.html_outline import Outline
from weirhouse.llm.queries import html_extraction
from weirhouse.llm.style_tree import extract_main_text
from weirhouse.sources.tables import create_literal_df, read_table


def extract_texts(spark, pages: list[tuple[str | None, str | None]]) -> list[str]:
    df = create_literal_df(
        spark,
        [(n, *page) for n, page in enumerate(pages)],
        "page_id long, url string, html string",
    )
    return collect_ordered_values(extract_main_text(df), "text", "page_id")


def join_normalized_texts(*texts: str) -> str:
    return " ".join(" ".join(texts).split())


def test_entropy_removes_template_without_markup_hints(spark):
    def make_page(n: int) -> str:
        article = f"<h1>{prose(n, 4)}</h1><p>{prose(100 + n)}<p>A line that all articles share.</p>"
        return (
            f"<div>{prose(900, 200)}</div><div>{prose(901 + n % 3, 20)}</div>"
            f"<div>{article}<div>Read {n * 37} times</div></div><p>Imprint and privacy"
        )

    pages = [
        (f"https://{'WWW.' * (n % 2)}site.example/{n}", make_page(n)) for n in range(30)
    ]
    *texts, other_host_text = extract_texts(
        spark, [*pages, ("https://other.example/", make_page(0))]
    )
    assert texts == [
        join_normalized_texts(
            prose(n, 4), prose(100 + n), "A line that all articles share."
        )
        for n in range(30)
    ]
    assert other_host_text.startswith(join_normalized_texts(prose(900, 200)))


def test_removes_unmarked_comments_and_keeps_article_sections_and_tables(spark):
    def make_paragraphs(seed: int, count: int) -> list[str]:
        return [prose(1_000 * seed + i, 30) for i in range(count)]

    pages, expected = [], []
    for n in range(1, 13):
        comments = "".join(
            f"<div><b>Reader {n}</b><p>{text}</div>"
            for text in make_paragraphs(100 + n, 3)
        )
        body = f"<p>{'<p>'.join(make_paragraphs(n, 4))}<table><tr><th>Year<tr><td>2024</table>"
        sections = "".join(
            f"<section><p>{text}</section>" for text in make_paragraphs(n, 4)
        )
        pages += [
            (
                "http://flat.example",
                f"<div><h1>{prose(n, 3)}</h1>{body}</div><div>{comments}</div>",
            ),
            (
                "http://nested.example",
                f"<div><div><h1>{prose(n, 40)}</h1></div>{sections}</div><div>{comments}</div>",
            ),
        ]
        expected += [
            join_normalized_texts(prose(n, 3), *make_paragraphs(n, 4), "Year 2024"),
            join_normalized_texts(prose(n, 40), *make_paragraphs(n, 4)),
        ]
    assert extract_texts(spark, pages) == expected


def test_article_element_keeps_sections_after_longest_section(spark):
    pages, expected = [], []
    for n in range(1, 8):
        title, comment, *texts = (prose(100 * n + i, 30) for i in range(7))
        first = f"<section><h1>{title}</h1><p>{'<p>'.join(texts[:3])}</section>"
        rest = "".join(f"<section><p>{text}</section>" for text in texts[3:])
        page = f"<article>{first}{rest}<div class=comments>{comment}</div></article><div>{comment}</div>"
        pages.append(
            ("http://many.example" if n > 1 else "http://single.example", page)
        )
        expected.append(join_normalized_texts(title, *texts))
    assert extract_texts(spark, pages) == expected


def test_single_page_hosts_fall_back_to_markup_and_link_heuristics(spark):
    boilerplate = (
        '<header><h1>Site</h1></header><div id="cookieNotice">We use cookies</div><aside>More</aside>'
        "<ul><li><a href=/a>Home</a><li><a href='/b?x>1'>About</a></ul><form>Search <button>Go</button></form>"
        f'<p hidden>Secret</p><section class="comments"><article>{prose(2, 200)}</article></section><footer>c</footer>'
    )
    cases = {
        f"{boilerplate}<div><h1>Title</h1><p>{prose(1)}</div>": join_normalized_texts(
            "Title", prose(1)
        ),
        f"<form><div class=sidebar-layout><h1>Title</h1>{prose(1)}</div></form>": join_normalized_texts(
            "Title", prose(1)
        ),
        f"<div>{prose(3)}</div><article><header><h1>Short</h1></header>one</article>": "Short one",
        "<title>T</title><p>un<b>bro</b>ken<br>a &amp;amp; b&#33;&nbsp;&lt;p&gt;<!-- <p>x --><p> 1 < 2 ": (
            "unbroken a &amp; b! <p> 1 < 2"
        ),
        '<SCRIPT>let a = "</p>"</script ><style>p {}</style><table><tr><td>a<td>b<tr><td>c</table>': "a b c",
        "<div class='post has-comments tag-social'>kept</div>": "kept",
        "<nav>Only a menu</nav>": "",
        "<div>" * 3_000 + "deep": "deep",
        "": "",
        None: "",
    }
    assert extract_texts(
        spark, [(f"http://host{n}.example", page) for n, page in enumerate(cases)]
    ) == list(cases.values())


def test_keeps_article_when_all_host_pages_are_duplicates(spark):
    page = f"<nav>Menu</nav><div><h1>Title</h1><p>{prose(1)}</p></div>"
    assert (
        extract_texts(spark, [(None, page)] * 5)
        == [join_normalized_texts("Title", prose(1))] * 5
    )


FRAGMENTS = [
    "<p>",
    "</p>",
    "<div class=ad>",
    "</div>",
    "<a>",
    "</a>",
    "<li>",
    "<svg/>",
    "<",
    "='",
    "<!--",
    "x",
    "&#",
]


@given(st.lists(st.sampled_from([*FRAGMENTS, "<span hidden>", "</span>", "9" * 5_000])))
def test_malformed_html_never_raises(fragments):
    outline = Outline("".join(fragments), "host")
    assert len(outline.blocks) == len(outline.owners)
    assert all(branch.parent < index for index, branch in enumerate(outline.branches))


@pytest.mark.parametrize("data", ["small", "medium"])
def test_extracts_article_from_every_page(spark, data_dirs, data):
    pages = collect_ordered_values(
        read_table(spark, data_dirs[data], "pages"), "html", "page_id"
    )
    articles = [
        re.search("<article>(.*)</article>", page, re.DOTALL)[1] for page in pages
    ]
    expected = [
        join_normalized_texts(html.unescape(re.sub("<[^>]*>", " ", article)))
        for article in articles
    ]
    assert (
        collect_ordered_values(
            html_extraction(spark, data_dirs[data]), "text", "page_id"
        )
        == expected
    )
