"""Cleaning and validation queries over the pending feed batch in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from cardsift.cleaning import screening, transform
from cardsift.schema import CORE_COLUMNS
from cardsift.sources.tables import FEED, read_table


def transform_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed records with UTC timestamps, numeric amounts and null categories filled."""
    typed_df = transform.transform_transactions(read_table(spark, data_dir, FEED)).rows
    return typed_df.select("record_id", *CORE_COLUMNS, "card1")


def contract_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed records that violate each of the fact table's validation rules."""
    return screening.count_rule_violations(read_table(spark, data_dir, FEED))
