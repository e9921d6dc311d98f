import re
from collections import Counter
from dataclasses import replace

import pytest

from tests.compare import assert_rows, to_sorted_rows
from tests.llm.corpus import collect_ordered_values
from weirhouse.llm.mixing import Mixture, mix_sources, named_weights, plan_mixture
from weirhouse.llm.queries import MIXTURE, source_mixing
from weirhouse.plans.explain import PlanSummary
from weirhouse.sources.tables import create_literal_df

SCHEMA = "doc_id long, source string, size long"


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    # In code point order the weights are 5, 2, 1, 5, 2. "B" hits its cap, then "a", leaving 920 of the 1,500 budget.
    sizes = {"B": 40, "a": 250, "￿": 310, "😀": 0, None: 400}
    df = create_literal_df(
        spark, [(n, *entry) for n, entry in enumerate(sizes.items())], SCHEMA
    )
    assert collect_ordered_values(plan_mixture(df, MIXTURE), "target") == pytest.approx(
        [80, 500, 920 / 3, 0, 1840 / 3]
    )


def test_copy_count_is_floor_or_ceiling_of_sampling_rate(spark):
    df = spark.range(30_000).selectExpr(
        "id AS doc_id", "string(id % 3) AS source", "1L AS size"
    )
    mixture = Mixture(named_weights({"0": 9, "1": 1}), draws=1)
    copy_counts = Counter(
        to_sorted_rows(mix_sources(df, mixture).select("source", "copy"))
    )
    assert copy_counts == pytest.approx(
        {("0", 0): 10_000, ("0", 1): 10_000, ("0", 2): 7_000, ("1", 0): 3_000}, abs=150
    )
    assert copy_counts["0", 1] == 10_000


def test_oversized_budget_fills_every_source_to_its_cap(spark):
    df = create_literal_df(
        spark, [(1, "a", 5), (2, "b", 7), (3, "b", None), (4, "c", 0)], SCHEMA
    )
    copies_df = plan_mixture(df, replace(MIXTURE, scale=9)).select("doc_id", "copies")
    assert_rows(copies_df, [(1, 2), (2, 2), (3, 2), (4, 0)])


def test_mixing_approximates_targets_deterministically_without_python_udfs(
    spark, settings, data_dirs
):
    result = source_mixing(spark, data_dirs["medium"])
    assert not re.search(
        "Python|Arrow|Pandas", " ".join(PlanSummary.of(result).operators)
    )
    rows = to_sorted_rows(result)
    words_by_source = Counter()
    for _, size, source_size, target, sampled_words, _ in rows:
        assert 0 <= sampled_words <= 2 * size
        words_by_source[source_size, target] += sampled_words
    assert list(words_by_source.values()) == pytest.approx(
        [target for _, target in words_by_source], rel=0.03
    )
    assert sum(target for _, target in words_by_source) == pytest.approx(
        1.5 * sum(size for size, _ in words_by_source)
    )
    settings(
        {"spark.sql.shuffle.partitions": 3, "spark.sql.autoBroadcastJoinThreshold": -1}
    )
    assert to_sorted_rows(source_mixing(spark, data_dirs["medium"])) == rows
