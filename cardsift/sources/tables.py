"""Readers for a data directory with one Parquet file or directory, ``<name>.parquet``, per table."""

from pyspark.sql import DataFrame, SparkSession

from cardsift import schema

EXPORT = "raw_transactions"
IDENTITY = "raw_identity"
FACTS = "fact_transactions"
FEED = "transaction_feed"
MESSAGES = "payment_messages"
FILES = "source_files"
LINES = "source_lines"

# The two exports have no fixed schema: their columns vary, and loads pass all of them through.
_TABLE_SCHEMAS = {
    FACTS: schema.FACT_SCHEMA,
    FEED: schema.FEED_SCHEMA,
    MESSAGES: schema.MESSAGE_SCHEMA,
    FILES: schema.FILES_SCHEMA,
    LINES: schema.LINES_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory."""
    reader = (
        spark.read.schema(_TABLE_SCHEMAS[name])
        if name in _TABLE_SCHEMAS
        else spark.read
    )
    return reader.parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a table's files, oldest first. By default, each micro-batch reads all new files."""
    reader = spark.readStream.schema(_TABLE_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The streaming file source rejects a path to a single file but accepts a glob that matches it.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
