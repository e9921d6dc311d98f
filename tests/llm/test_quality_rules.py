import random
import re
from collections import Counter

from tests.compare import assert_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_ordered_values, documents, prose
from weirhouse.llm.quality_rules import QualityThresholds, apply_quality_rules
from weirhouse.llm.queries import quality_rules
from weirhouse.plans.explain import PlanSummary

WORD = re.compile(r"[^ \t\n\v\f\r]+")


def reference_quality_metrics(text: str | None) -> tuple:
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            start + i
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for i in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 50 or 2 * n_repeated > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_metrics_match_reference_without_python_udfs(spark, tmp_path):
    rng = random.Random(0)
    half_repeated = " ".join([*map(str, range(25)), *["x"] * 25])
    random_texts = [
        "".join(rng.choices(["a ", "b ", "c\n", "#", "\t", "é"], k=rng.randrange(90)))
        for _ in range(60)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        half_repeated,
        f"{half_repeated} x",
        prose(1, 49),
        prose(1, 50),
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    result = quality_rules(spark, str(tmp_path))
    assert not re.search(
        "Python|Arrow|Pandas", " ".join(PlanSummary.of(result).operators)
    )
    assert_rows(
        result.select(*result.columns[:7]),
        [(n, *reference_quality_metrics(text)) for n, text in enumerate(texts)],
    )


def test_removes_boilerplate_lines_per_host_and_rejects_mostly_boilerplate_documents(
    spark, many_partitions
):
    notice = prose(99, 300).replace("\n", " ")
    with_header = [
        f"{'Page PAGE'.split()[n % 2]}  {n}\tof 20 \n\n{prose(n)}" for n in range(5)
    ]
    with_notice = [f"{notice}\n{prose(10 + n, 20)}" for n in range(5)]
    duplicates = [prose(20)] * 9
    rare = [f"Seen four times\nSeen four times\n{prose(30 + n)}" for n in range(4)]
    other_host_df = documents(spark, [with_header[0]], source=None).selectExpr(
        "99L", "* EXCEPT (doc_id)"
    )
    df = documents(spark, with_header + with_notice + duplicates + rare).union(
        other_host_df
    )

    result = apply_quality_rules(df).select(
        "doc_id", "clean_text", "n_removed_lines", "kept"
    )
    stripped = [(f"\n{prose(n)}", 1, True) for n in range(5)] + [
        (prose(10 + n, 20), 1, False) for n in range(5)
    ]
    expected = [
        (n, *row)
        for n, row in enumerate(
            stripped + [(text, 0, True) for text in duplicates + rare]
        )
    ]
    assert_rows(result, [*expected, (99, with_header[0], 0, True)])
    assert set(
        collect_ordered_values(
            apply_quality_rules(df, limits=QualityThresholds(line_share=0.34)),
            "n_removed_lines",
        )
    ) == {0}


def test_boilerplate_removal_is_independent_of_host_size(spark):
    texts, outcomes = [], []
    for group_size in (4, 5, 10, 11):
        passage = prose(group_size, 300).replace("\n", " ")
        for unique_text in (prose(100 * group_size + n, 20) for n in range(group_size)):
            texts.append(f"{passage}\n{unique_text}")
            outcomes.append(
                (unique_text, False) if group_size > 4 else (texts[-1], True)
            )
    filler = [prose(10_000 + n, 10) for n in range(4_000)]
    df = documents(spark, texts, source="small").union(
        documents(spark, texts + filler, source="hot")
    )

    result = apply_quality_rules(df).where(f"doc_id < {len(texts)}")
    expected = [
        (host, n, *outcome)
        for host in ("small", "hot")
        for n, outcome in enumerate(outcomes)
    ]
    assert_rows(result.select("source", "doc_id", "clean_text", "kept"), expected)


def test_removes_lines_above_frequency_cap_regardless_of_line_share(spark):
    passage = prose(99, 300).replace("\n", " ")
    above_cap = [f"{passage}\n{prose(n, 20)}" for n in range(11)]
    at_cap = [f"Seen ten times\n{prose(20 + n)}" for n in range(10)]
    filler = [prose(100 + n, 10) for n in range(4_000)]
    df = documents(spark, above_cap, source="small").union(
        documents(spark, above_cap + at_cap + filler, source="hot")
    )

    quality_df = apply_quality_rules(df, limits=QualityThresholds(line_share=0.005))
    result = quality_df.where("doc_id < 21").select(
        "source", "doc_id", "clean_text", "kept"
    )
    stripped = [
        (host, n, prose(n, 20), False) for host in ("small", "hot") for n in range(11)
    ]
    assert_rows(
        result, stripped + [("hot", n, text, True) for n, text in enumerate(at_cap, 11)]
    )
