"""Read many small CSV deliveries, each with its own header, in a single job.

Files are represented by ``files_df`` (file_id, file_name) and ``lines_df`` (file_id, line_no, line_text). Blank lines
are ignored, and the first non-blank line of a file is its header.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardsift.functions.clock import export_time
from cardsift.functions.numbers import to_decimal, to_integer
from cardsift.functions.text import split_csv_line, null_if_missing_sql, unquoted
from cardsift.operators.lookup import Measured, join_lookup
from cardsift.schema import CORE_COLUMNS, CORE_HEADERS, REQUIRED_HEADERS, SECONDS
from cardsift.session import checkpointed
from cardsift.sources.validation import MIN_COLUMNS


def read_delivered_files(
    spark: SparkSession, input_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read a directory recursively into ``files_df`` and ``lines_df``. Each file ID is a hash of the file path.

    Large files are split across tasks; line numbering continues from one split to the next.
    """
    text_df = spark.read.text(input_dir, recursiveFileLookup=True)
    # Empty files produce no rows, so take the file names from the listing that Spark built for the scan.
    file_names_df = spark.createDataFrame(
        pa.table({"file_name": pa.array(text_df.inputFiles(), pa.string())})
    )
    raw_lines_df = checkpointed(
        text_df.select(
            _file_id(F.col("_metadata.file_path")),
            F.col("_metadata.file_block_start").alias("part"),
            F.monotonically_increasing_id().alias("position"),
            F.col("value").alias("line_text"),
        )
    )
    cumulative_lines = F.sum(F.count("*")).over(
        Window.partitionBy("file_id").orderBy("part")
    )
    offsets_df = raw_lines_df.groupBy("file_id", "part").agg(
        (cumulative_lines - F.max("position")).alias("shift")
    )
    lines_df = raw_lines_df.join(offsets_df, ["file_id", "part"]).withColumn(
        "line_no", F.col("position") + F.col("shift")
    )
    return file_names_df.select(
        _file_id(F.col("file_name")), "file_name"
    ), lines_df.select("file_id", "line_no", "line_text")


def file_layouts(lines_df: DataFrame) -> Measured:
    """Return the header line number, field count and core field positions (``places``) of each non-empty file.

    Positions are 1-based, with 0 for fields missing from the header. The field count is null if its quoting is invalid.
    """
    position_exprs = (
        f"int(array_position(names, '{header}')) AS {header.lower()}"
        for header in CORE_HEADERS
    )
    return Measured.of(
        _headers(lines_df).selectExpr(
            "file_id",
            "header_no",
            "array_size(names) AS expected_fields",
            f"struct({', '.join(position_exprs)}) AS places",
        )
    )


def extract_fields(lines_df: DataFrame, layouts: Measured | None = None) -> DataFrame:
    """Extract the nine core fields of each data line as strings, with null for absent fields and missing-value markers.

    Skips lines with invalid quoting or more fields than their header, and files that have invalid header quoting
    or are not in the given :func:`file_layouts`. Each row also includes its file's ``places``.
    """
    parsable_df = _lines_with_layout(lines_df, layouts).filter(
        "NOT is_header AND found_fields <= expected_fields"
    )
    return _with_fields(parsable_df, CORE_COLUMNS).select(
        "file_id", "line_no", *CORE_COLUMNS, "places"
    )


def malformed_lines(lines_df: DataFrame) -> DataFrame:
    """Return malformed lines for the sender to fix. If a file's header is malformed, only the header is reported."""
    expected = F.col("expected_fields")
    actual = F.col("found_fields")
    error_type = (
        F.when(actual.isNull(), "bad_quotes")
        .when(actual > expected, "too_many_fields")
        .otherwise("too_few_fields")
    )
    is_malformed = F.when(expected.isNull(), F.col("is_header")).otherwise(
        ~actual.eqNullSafe(expected)
    )
    return (
        _lines_with_layout(lines_df)
        .filter(is_malformed)
        .select(
            "file_id",
            "line_no",
            error_type.alias("problem"),
            expected,
            actual,
            "line_text",
        )
    )


def validate_files(files_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Return each file's row count, column count, missing required columns and validity flag."""
    header_names = F.coalesce("names", F.array())
    file_stats_df = files_df.join(_headers(lines_df), "file_id", "left").select(
        "file_id",
        F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
        F.array_size(header_names).alias("n_columns"),
        F.array_join(
            F.array_except(F.lit(list(REQUIRED_HEADERS)), header_names), ","
        ).alias("missing_columns"),
    )
    is_valid = (
        (F.col("n_rows") > 0)
        & (F.col("n_columns") >= MIN_COLUMNS)
        & (F.col("missing_columns") == "")
    )
    return file_stats_df.withColumn("is_valid", is_valid)


def classify_file_failures(
    files_df: DataFrame, lines_df: DataFrame, layouts: Measured | None = None
) -> DataFrame:
    """Return each file's first load-blocking ``failure`` (null if none) and its ``rows_extracted``.

    Lines with too few fields and unparsable amounts are not failures. A file that fails at the extract stage
    reports zero extracted rows.
    """
    is_data = ~F.col("is_header")
    transaction_time = F.col("transactiondt")
    has_invalid_value = (
        to_integer(F.col("transactionid"), "bigint").isNull()
        | to_integer(F.col("isfraud"), "smallint").isNull()
        | (
            transaction_time.isNotNull()
            & export_time(to_decimal(transaction_time, SECONDS)).isNull()
        )
    )
    file_stats_df = (
        _with_fields(
            _lines_with_layout(lines_df, layouts),
            ("transactionid", "transactiondt", "isfraud"),
        )
        .groupBy("file_id")
        .agg(
            F.count_if(is_data).alias("n_rows"),
            F.max("expected_fields").alias("n_columns"),
            F.every(
                F.coalesce(
                    F.col("found_fields") <= F.col("expected_fields"), F.lit(False)
                )
            ).alias("readable"),
            F.every(
                F.least(*(F.col("places")[name.lower()] for name in REQUIRED_HEADERS))
                > 0
            ).alias("complete"),
            F.some(is_data & has_invalid_value).alias("bad_value"),
        )
    )
    extract_failure = (
        F.when(~F.col("readable"), "unreadable")
        .when(F.coalesce("n_rows", F.lit(0)) == 0, "empty")
        .when(F.col("n_columns") < MIN_COLUMNS, "too_few_columns")
    )
    transform_failure = F.when(~F.col("complete"), "missing_columns").when(
        F.col("bad_value"), "bad_value"
    )
    return files_df.join(file_stats_df, "file_id", "left").select(
        "file_id",
        F.col("file_name").alias("source"),
        F.coalesce(extract_failure, transform_failure).alias("failure"),
        F.when(extract_failure.isNull(), F.col("n_rows"))
        .otherwise(0)
        .alias("rows_extracted"),
    )


def _file_id(path: Column) -> Column:
    return F.xxhash64(F.replace(path, F.lit(":///"), F.lit(":/"))).alias("file_id")


def _drop_blank_lines(lines_df: DataFrame) -> DataFrame:
    return lines_df.filter(F.trim("line_text") != "")


def _headers(lines_df: DataFrame) -> DataFrame:
    """Return the header line number, column ``names`` and data line count of each non-empty file."""
    return (
        _drop_blank_lines(lines_df)
        .groupBy("file_id")
        .agg(
            F.min("line_no").alias("header_no"),
            F.transform(
                split_csv_line(F.min_by("line_text", "line_no")), unquoted
            ).alias("names"),
            (F.count("*") - 1).alias("n_rows"),
        )
    )


def _with_fields(lines_df: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Add the given core fields. Separate projections keep Spark from re-evaluating each step in the next."""
    extracted_df = lines_df.withColumns(
        {name: F.expr(f"get(fields, places.{name} - 1)") for name in field_names}
    )
    unquoted_df = extracted_df.withColumns(
        {name: unquoted(F.col(name)) for name in field_names}
    )
    return unquoted_df.withColumns(
        {name: F.expr(null_if_missing_sql(name)) for name in field_names}
    )


def _lines_with_layout(
    lines_df: DataFrame, layouts: Measured | None = None
) -> DataFrame:
    """Join each line to its file's layout and split it into ``fields``. Large files stay distributed across tasks."""
    return (
        join_lookup(
            _drop_blank_lines(lines_df),
            layouts or file_layouts(lines_df),
            ["file_id"],
            "inner",
        )
        .withColumns(
            {
                "is_header": F.col("line_no") == F.col("header_no"),
                "fields": split_csv_line(F.col("line_text")),
            }
        )
        .withColumn("found_fields", F.array_size("fields"))
    )
