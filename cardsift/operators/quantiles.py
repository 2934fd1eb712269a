"""Exact percentiles that, unlike Spark's ``percentile``, do not collect a group's values in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsift.operators.sequences import with_running_totals
from cardsift.operators.slices import Slices


def exact_percentiles(
    counts: DataFrame,
    group: Sequence[str],
    buckets: Slices | str,
    percents: Sequence[int],
) -> DataFrame:
    """Return one row per group, with each ``p<percent>`` column interpolated at ``percent / 100 * (n - 1)``.

    ``counts`` has one row per group and non-null ``value``, with its frequency ``n``; ``buckets`` are as in
    :func:`with_running_totals`. Positions are computed in integer hundredths, so decimal values stay exact.
    """
    cumulative_counts = with_running_totals(
        counts, group, ["value"], buckets, {"reached": F.col("n")}
    )

    def get_value_at(position: Column) -> Column:
        return F.max(
            F.when(
                position.between(F.col("reached") - F.col("n"), F.col("reached") - 1),
                F.col("value"),
            )
        )

    percentiles = []
    for percent in percents:
        scaled_position = f"{percent:d} * (reached_overall - 1)"
        lower = get_value_at(F.expr(f"({scaled_position}) div 100"))
        upper = get_value_at(F.expr(f"({scaled_position} + 99) div 100"))
        fraction = F.max(
            F.expr(f"cast(({scaled_position}) % 100 as decimal(2,0)) * 0.01")
        )
        percentiles.append((lower + (upper - lower) * fraction).alias(f"p{percent}"))
    return cumulative_counts.groupBy(*group).agg(*percentiles)


def amount_percentiles(
    rows: DataFrame, group: Sequence[str], amount_col: str, percents: Sequence[int]
) -> DataFrame:
    """Compute :func:`exact_percentiles` over the non-null values of a ``decimal(12,2)`` column.

    Bucketing by the square root of the amount in cents gives at most two million buckets of two million values each.
    """
    amounts = rows.filter(F.col(amount_col).isNotNull())
    counts = amounts.groupBy(*group, F.col(amount_col).alias("value")).agg(
        F.count("*").alias("n")
    )
    bucket = F.floor(F.signum("value") * F.sqrt(F.abs("value") * 100))
    return exact_percentiles(
        counts.withColumn("bucket", bucket), group, "bucket", percents
    )
