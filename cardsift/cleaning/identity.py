"""Deduplicate identity records and join them to transactions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsift.functions.text import quoted_name, unknown_if_blank
from cardsift.operators.lookup import join_lookup
from cardsift.operators.versions import first_per_key
from cardsift.schema import DEVICE_COLUMNS


def deduplicate_identity(identity_df: DataFrame) -> DataFrame:
    """Return one record per transaction ID, with all export columns and a ``source_rows`` count.

    Blank device strings become ``unknown``. Among duplicates, keep the first row ordered by fingerprint (nulls last),
    device type and model. A row hash breaks remaining ties so the result is deterministic.
    """
    identity_df = identity_df.toDF(*(name.lower() for name in identity_df.columns))
    device_cols = [name for name in DEVICE_COLUMNS if name in identity_df.columns]
    filled_df = identity_df.withColumns(
        {name: unknown_if_blank(F.col(name)) for name in device_cols if name != "id_02"}
    )

    # Put the ordering columns first. Passing them as a separate sort key would shuffle them twice.
    nulls_last = (
        [F.col("id_02").isNull().alias("_no_fingerprint")]
        if "id_02" in device_cols
        else []
    )
    other_cols = [
        quoted_name(name) for name in identity_df.columns if name not in device_cols
    ]
    sortable_df = filled_df.select(
        *nulls_last, *device_cols, F.xxhash64("*").alias("_hash"), *other_cols
    )
    deduplicated_df = first_per_key(
        sortable_df, ["transactionid"], [], F.count("*").alias("_n")
    )
    value_cols = [
        quoted_name(name) for name in identity_df.columns if name != "transactionid"
    ]
    return deduplicated_df.select(
        "transactionid", *value_cols, F.col("_n").alias("source_rows")
    )


def deduplicate_devices(identity_df: DataFrame) -> DataFrame:
    """Apply :func:`deduplicate_identity` to the device columns only, to avoid reading or shuffling the rest."""
    return deduplicate_identity(identity_df.select("transactionid", *DEVICE_COLUMNS))


def join_identity(transactions_df: DataFrame, identity_df: DataFrame) -> DataFrame:
    """Left join deduplicated identity records to transactions and add ``has_identity``, preserving the row count."""
    lookup_df = identity_df.select(F.lit(True).alias("has_identity"), "*").drop(
        "source_rows"
    )
    joined_df = join_lookup(transactions_df, lookup_df, ["transactionid"])
    return joined_df.withColumn("has_identity", F.col("has_identity").isNotNull())
