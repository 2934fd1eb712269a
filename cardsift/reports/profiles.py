"""Data profiling of wide exports, for exploratory analysis before modelling.

Each profile unpivots columns into rows and counts values in one aggregation, instead of running one job per column.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsift.cleaning.transform import amount_text, fill_null_category
from cardsift.functions.measures import fraud_counts, fraud_rate, percentage
from cardsift.functions.numbers import to_money
from cardsift.functions.text import quoted_name
from cardsift.operators.correlation import pairwise_correlations
from cardsift.operators.quantiles import exact_percentiles
from cardsift.operators.slices import Slices
from cardsift.schema import CATEGORIES, MATCH_COLUMNS, NUMERIC_FEATURES
from cardsift.session import checkpointed, create_literal_df


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null and exact distinct counts for each column of the given tables."""
    columns, value_count_dfs = [], []
    for table_name, df in tables.items():
        # Unpivot columns of the same type together to avoid casting values to strings.
        columns_by_type = defaultdict(list)
        for name, dtype in df.dtypes:
            columns_by_type[dtype].append(name)
        for col_names in columns_by_type.values():
            counts_df = (
                _unpivot_columns(df, col_names).groupBy("place", "value").count()
            )
            value_count_dfs.append(
                counts_df.select(
                    F.col("place") + len(columns), F.col("value").isNull(), "count"
                )
            )
            columns += [
                {"table_name": table_name, "column_name": name} for name in col_names
            ]

    stats_df = (
        reduce(DataFrame.union, value_count_dfs)
        .toDF("place", "is_null", "count")
        .groupBy("place")
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(F.when(F.col("is_null"), F.col("count"))).alias("n_null"),
            F.count_if(~F.col("is_null")).alias("n_distinct"),
        )
    )
    indexed_columns = [
        {"place": index, **column} for index, column in enumerate(columns)
    ]
    return (
        create_literal_df(
            stats_df.sparkSession,
            indexed_columns,
            "place int, table_name string, column_name string",
        )
        .join(stats_df, "place", "left")
        .fillna(0)
        .withColumn("null_pct", percentage(F.col("n_null"), F.col("n_rows")))
        .select(
            "table_name", "column_name", "n_rows", "n_null", "null_pct", "n_distinct"
        )
    )


def numeric_profile(
    export: DataFrame, features: Sequence[str] = ("amount", *NUMERIC_FEATURES)
) -> DataFrame:
    """Compute count, range, mean, standard deviation and exact quartiles of finite values per feature and label."""
    group_keys = ["place", "isfraud"]
    numeric_df = _with_amount(export).select(
        "isfraud", *(F.col(name).cast("double") for name in features)
    )
    finite_df = _unpivot_columns(numeric_df, features, "isfraud").filter(
        F.abs("value") < float("inf")
    )
    counts_df = checkpointed(
        finite_df.groupBy(*group_keys, "value").agg(F.count("*").alias("n"))
    )
    quartiles_df = exact_percentiles(
        counts_df,
        group_keys,
        Slices.of(counts_df, [*group_keys, "value"]),
        [25, 50, 75],
    )

    # Centre values on the median to avoid catastrophic cancellation when the mean is large relative to the spread.
    n = F.col("n")
    deviation = F.col("value") - F.col("p50")
    n_values = F.sum(n)
    deviation_sum = F.sum(n * deviation)
    variance = F.try_divide(
        F.sum(n * deviation * deviation) - deviation_sum * deviation_sum / n_values,
        n_values - 1,
    )
    # The quartiles are small enough to broadcast: one row per feature and label.
    return (
        counts_df.join(F.broadcast(quartiles_df), group_keys)
        .groupBy(F.lit(list(features))[F.col("place")].alias("feature"), "isfraud")
        .agg(
            n_values.alias("n_values"),
            F.sum(F.when(F.col("value") == 0, n).otherwise(0)).alias("n_zero"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            (F.max("p50") + deviation_sum / n_values).alias("mean_value"),
            F.sqrt(variance).alias("std_value"),
            *(F.max(name).alias(name) for name in ("p25", "p50", "p75")),
        )
    )


def category_top_values(
    export: DataFrame,
    columns: Sequence[str] = CATEGORIES + MATCH_COLUMNS,
    top_n: int = 10,
) -> DataFrame:
    """Return the ``top_n`` most frequent values of each categorical column, with their fraud rates."""
    filled_df = export.select(
        "isfraud", *(fill_null_category(name).alias(name) for name in columns)
    )
    frequency_window = Window.partitionBy("place").orderBy(
        F.desc("total_transactions"), "value"
    )
    return (
        _unpivot_columns(filled_df, columns, "isfraud")
        .groupBy("place", "value")
        .agg(*fraud_counts(), fraud_rate())
        .select(
            F.lit(list(columns))[F.col("place")].alias("column_name"),
            F.row_number().over(frequency_window).alias("value_rank"),
            F.col("value").alias("category_value"),
            "total_transactions",
            "total_fraud",
            "fraud_rate_pct",
        )
        .filter(F.col("value_rank") <= top_n)
    )


def feature_correlations(
    export: DataFrame,
    features: Sequence[str] = ("amount", "isfraud", *NUMERIC_FEATURES),
) -> DataFrame:
    """Compute pairwise correlations of the features, including the label, over rows where both values are present."""
    return pairwise_correlations(_with_amount(export), features)


def _with_amount(export: DataFrame) -> DataFrame:
    return export.withColumn("amount", to_money(amount_text()))


def _unpivot_columns(
    df: DataFrame, value_cols: Sequence[str], *id_cols: str
) -> DataFrame:
    """Unpivot ``value_cols`` into rows of ``place`` (the index in ``value_cols``) and ``value``."""
    return df.select(
        *id_cols,
        F.posexplode(F.array(*map(quoted_name, value_cols))).alias("place", "value"),
    )
