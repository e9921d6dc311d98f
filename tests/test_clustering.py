import pytest

from weirhouse.operators.clustering import assign_clusters


@pytest.mark.parametrize("k", [4, 6])
def test_outliers_in_large_table_form_singleton_clusters(spark, k):
    df = spark.range(50_000).selectExpr(
        "id", "array(IF(id < 3, 1000 * (id + 1), 0), 7L) AS point"
    )
    cluster_sizes = dict(
        assign_clusters(df, "id", "point", k, "cluster")
        .groupBy("cluster")
        .count()
        .collect()
    )
    assert sorted(cluster_sizes) == [0, 1, 2, 3]
    assert sorted(cluster_sizes.values()) == [1, 1, 1, 49_997]
