"""Lag, lead and running totals over window partitions too large for a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsift.operators.slices import Slices


def with_previous(
    rows: DataFrame, group: str, slices: Slices, columns: Mapping[str, str]
) -> DataFrame:
    """Add values from the previous row in the group (lag); ``columns`` maps output names to source columns.

    The sort key of ``slices`` must start with ``group`` and be unique, and every slice boundary must exist in ``rows``.
    Rows with a null ``group`` form their own group.
    """
    return _with_adjacent_row(rows, group, slices, columns, offset=-1)


def with_next(
    rows: DataFrame, group: str, slices: Slices, columns: Mapping[str, str]
) -> DataFrame:
    """Add values from the next row in the group (lead); see :func:`with_previous` for requirements."""
    return _with_adjacent_row(rows, group, slices, columns, offset=1)


def _with_adjacent_row(
    rows: DataFrame, group: str, slices: Slices, columns: Mapping[str, str], offset: int
) -> DataFrame:
    """Compute lag or lead with one shuffle and no join by copying each boundary row into both adjacent slices.

    Any two consecutive rows then share a slice. Only the copy in the same slice as the row at ``offset`` is kept.
    """
    sliced = (
        slices.numbered(rows, "_home")
        .withColumn(
            "_on_cut", slices.end_of("_home").eqNullSafe(F.struct(*slices.order))
        )
        .withColumn(
            "_shift",
            F.explode(F.when(F.col("_on_cut"), F.lit([0, 1])).otherwise(F.lit([0]))),
        )
        .select(
            *rows.columns,
            (F.col("_home") + F.col("_shift")).alias("_slice"),
            (~F.col("_on_cut") | (F.col("_shift") == int(offset > 0))).alias("_kept"),
        )
    )
    window = Window.partitionBy("_slice", group).orderBy(*slices.order[1:])
    offset_cols = {
        name: F.lead(source, offset).over(window) for name, source in columns.items()
    }
    return (
        slices.spread(sliced, "_slice")
        .withColumns(offset_cols)
        .filter("_kept")
        .drop("_slice", "_kept")
    )


def with_running_totals(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    buckets: Slices | str,
    measures: Mapping[str, Column],
) -> DataFrame:
    """For each entry in ``measures``, add its running total through the current row as ``<name>`` and its group
    total as ``<name>_overall``. As in SQL, a sum is null until the first non-null value.

    ``buckets`` is either slices over group and order, or a low-cardinality column that is non-decreasing in ``order``.
    Each bucket is summed independently, so the group-wide window processes only one row of totals per bucket.
    """
    is_sliced = isinstance(buckets, Slices)
    bucketed = (
        buckets.numbered(rows, "_bucket")
        if is_sliced
        else rows.withColumn("_bucket", F.col(buckets))
    )
    keyed = bucketed.withColumn("_cell", F.struct(*group, "_bucket"))

    group_window = Window.partitionBy(*(F.col("_cell")[name] for name in group))
    preceding_window = group_window.orderBy("_cell._bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    bucket_offsets = (
        keyed.groupBy("_cell")
        .agg(*(F.sum(measure).alias(name) for name, measure in measures.items()))
        .select(
            "_cell",
            *(
                F.sum(name).over(preceding_window).alias(f"_before_{name}")
                for name in measures
            ),
            *(
                F.sum(name).over(group_window).alias(f"{name}_overall")
                for name in measures
            ),
        )
    )
    if not group:
        # Only one row per bucket. With groups the size is unbounded, so Spark chooses the join from runtime statistics.
        bucket_offsets = F.broadcast(bucket_offsets)
    joined = keyed.join(bucket_offsets, "_cell")
    if is_sliced:
        joined = buckets.spread(joined, "_bucket")

    running_window = (
        Window.partitionBy("_bucket", *group)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = []
    for name, measure in measures.items():
        offset = F.col(f"_before_{name}")
        local_sum = F.sum(measure).over(running_window)
        totals += [
            F.coalesce(offset + local_sum, offset, local_sum).alias(name),
            f"{name}_overall",
        ]
    return joined.select(*rows.columns, *totals)
