"""Approximate quantiles from mergeable sketches."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile_approx, when

from weirhouse.operators.joins import skew_join
from weirhouse.plans.lineage import checkpoint_to_parquet


def estimate_quantiles(
    df: DataFrame,
    group_by: Sequence[str],
    column: str,
    quantiles: Mapping[str, float],
    *extra_aggs: Column,
    accuracy: int = 2_000,
) -> DataFrame:
    """Return one row per non-null group, with a column per named quantile plus any `extra_aggs`.

    The relative rank error is at most 1/`accuracy`. The sketch uses floating point, which loses
    precision for numbers with many digits, so a second pass replaces each estimate with the
    corresponding original value from the data.
    """
    values = checkpoint_to_parquet(df.select(*group_by, column))
    double_value = col(column).cast("double")
    approx_percentiles = percentile_approx(
        double_value, list(quantiles.values()), accuracy
    )
    estimates = values.groupBy(*group_by).agg(approx_percentiles.alias("_estimates"))
    quantile_aggs = [
        F.min(when(double_value >= col("_estimates")[index], col(column))).alias(name)
        for index, name in enumerate(quantiles)
    ]
    return (
        skew_join(values, estimates, group_by)
        .groupBy(*group_by)
        .agg(*quantile_aggs, *extra_aggs)
    )
