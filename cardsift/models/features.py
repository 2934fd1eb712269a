"""Case preparation and feature binning, shared by the fraud model and the anomaly score.

A *trait* is the hash of a feature and its bin, such as "card6 is credit" or "c2 is in [4, 8)". Log-scale bins need no
fitting and are robust to outliers. Missing values map to ``NO_TRAIT``. Features are defined as SQL expressions so that
a saved model includes its own preprocessing.
"""

import re
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsift import schema
from cardsift.cleaning.identity import join_identity, deduplicate_identity
from cardsift.functions.clock import DAY, HOUR, STORED_PERIOD, Period
from cardsift.functions.numbers import to_double_sql
from cardsift.operators.versions import first_per_key, split_unique_rows
from cardsift.session import checkpointed

NO_TRAIT = 0
# Vectors are sparse, so a large hash space is free and makes collisions between frequent bins very unlikely.
SLOTS = 1 << 30

_AMOUNT = to_double_sql("string(transactionamt)")
_CENTS = f"rint(abs({_AMOUNT}) * 100) % 100"
_RECEIVER = (
    f"CASE WHEN coalesce(r_emaildomain, '') IN ('', '{schema.UNKNOWN}') THEN NULL "
    "WHEN r_emaildomain = p_emaildomain THEN 'same domain' ELSE 'other domain' END"
)
_LABELS = (
    *schema.CODE_COLUMNS,
    *schema.MATCH_COLUMNS,
    *schema.CHECK_OUTCOME_COLUMNS,
    "devicetype",
    "deviceinfo",
)
_NUMBERS = (
    *schema.DISTANCE_COLUMNS,
    *schema.COUNT_COLUMNS,
    *schema.AGE_COLUMNS,
    *schema.CHECK_SCORE_COLUMNS,
)
_SIGNAL = re.compile(r"v[0-9]+")


class Feature(NamedTuple):
    """A named SQL expression, binned on a log scale if ``bands_per_doubling`` is set and categorical otherwise."""

    name: str
    value: str
    bands_per_doubling: int = 0

    @property
    def trait(self) -> str:
        """SQL expression that hashes the feature name and its binned value."""
        if self.bands_per_doubling:
            log2_sql = f"ln(abs(double({self.value}))) / ln(2)"
            bin_sql = (
                f"sign({self.value}), floor({log2_sql} * {self.bands_per_doubling})"
            )
        else:
            bin_sql = f"string({self.value})"
        return f"if(({self.value}) IS NULL, {NO_TRAIT}, hash(hash('{self.name}'), {bin_sql}))"


def select_features(columns: Collection[str]) -> list[Feature]:
    """Return the features for a source with these columns, including all signal columns and excluding identifiers."""
    columns = {name.lower() for name in columns}
    signal_cols = sorted(
        filter(_SIGNAL.fullmatch, columns), key=lambda name: (len(name), name)
    )
    features = [
        Feature("amount", _AMOUNT, bands_per_doubling=2),
        Feature(
            "cents",
            f"CASE WHEN {_CENTS} = 0 THEN 'none' WHEN {_CENTS} IN (50, 95, 99) THEN 'price tag' END",
        ),
        Feature("hour", f"pmod(transactiondt, {DAY}) DIV {3 * HOUR} * 3"),
        *(
            Feature(name, f"coalesce({name}, '{schema.UNKNOWN}')")
            for name in schema.CATEGORIES
            if name in columns
        ),
        *(Feature(name, name) for name in _LABELS if name in columns),
        *(
            Feature(name, name, bands_per_doubling=1)
            for name in (*_NUMBERS, *signal_cols)
            if name in columns
        ),
    ]
    if "p_emaildomain" in columns and "r_emaildomain" in columns:
        features.append(Feature("receiver", _RECEIVER))
    return features


def traits_sql(features: Sequence[Feature]) -> str:
    """Build SQL for an array of bin hashes in feature order, with ``NO_TRAIT`` for missing values."""
    return f"array({', '.join(feature.trait for feature in features)})"


def hash_to_slot(bin_hash: Column) -> Column:
    """Map a bin hash to its feature vector index. For integers, SQL's ``hash`` matches the one in ``HashingTF``."""
    return F.pmod(F.hash(bin_hash), F.lit(SLOTS))


def feature_name(features: Sequence[Feature], place: Column) -> Column:
    """Return the name of the feature at index ``place`` of the ``traits`` array."""
    return F.split(F.lit(" ".join(feature.name for feature in features)), " ")[place]


def build_export_cases(
    export: DataFrame,
    identity: DataFrame | None = None,
    period: Period | None = STORED_PERIOD,
) -> DataFrame:
    """Deduplicate by transaction id and time, keeping the maximum fraud label. Filter to ``period``, if given.

    Conflicting duplicates are resolved by a row hash that excludes the label.
    Rows with a unique key skip the deduplication sort and shuffle.
    """
    filtered_df = (
        export.filter(period.holds_seconds(F.col("transactiondt")))
        if period
        else export
    )
    row_hash = F.expr("xxhash64(* EXCEPT (isfraud, transactionid))")
    unique_df, duplicates_df = split_unique_rows(filtered_df, schema.KEY)
    deduped_df = checkpointed(
        first_per_key(
            duplicates_df, schema.KEY, [row_hash], F.max("isfraud").alias("_label")
        )
    )
    cases_df = (
        deduped_df.drop("isfraud")
        .withColumnRenamed("_label", "isfraud")
        .unionByName(unique_df)
    )
    return (
        cases_df
        if identity is None
        else join_identity(cases_df, deduplicate_identity(identity))
    )
