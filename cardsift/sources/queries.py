"""Extraction and validation queries for the delivered files in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from cardsift.sources import delivered_files
from cardsift.sources.tables import FILES, LINES, read_table


def csv_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the nine core fields from every parsable line, using each file's own header."""
    return delivered_files.extract_fields(read_table(spark, data_dir, LINES)).drop(
        "places"
    )


def csv_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines with invalid quoting or a different field count than their file's header."""
    return delivered_files.malformed_lines(read_table(spark, data_dir, LINES))


def source_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each file has data rows and all required columns."""
    return delivered_files.validate_files(
        read_table(spark, data_dir, FILES), read_table(spark, data_dir, LINES)
    )
