"""Column names, types and limits of the payment data."""

from pyspark.sql.types import (
    DataType,
    DecimalType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

UNKNOWN = "unknown"

MONEY = "decimal(12,2)"
MONEY_SUM = "decimal(22,2)"
SECONDS = "decimal(25,6)"

# The nine core fields as they appear in CSV headers and JSON keys, and the four that every load requires.
CORE_HEADERS = (
    "TransactionID",
    "TransactionDT",
    "TransactionAmt",
    "ProductCD",
    "card4",
    "card6",
    "P_emaildomain",
    "R_emaildomain",
    "isFraud",
)
REQUIRED_HEADERS = ("TransactionID", "TransactionDT", "TransactionAmt", "isFraud")

# Maximum length, in characters, of each categorical column in the fact table.
CATEGORY_LENGTHS = {
    "productcd": 10,
    "card4": 20,
    "card6": 20,
    "p_emaildomain": 100,
    "r_emaildomain": 100,
}

# Strings treated as null in CSV fields.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

CORE_COLUMNS = tuple(header.lower() for header in CORE_HEADERS)
CATEGORIES = tuple(CATEGORY_LENGTHS)
KEY = ("transactionid", "transactiondt")
MONTH = "transaction_month"
ARRIVAL_ORDER = ("received_at", "record_id")

CODE_COLUMNS = ("card2", "card3", "card5", "addr1", "addr2")
DISTANCE_COLUMNS = ("dist1", "dist2")
COUNT_COLUMNS = tuple(f"c{n}" for n in range(1, 15))
AGE_COLUMNS = tuple(f"d{n}" for n in range(1, 16))
MATCH_COLUMNS = tuple(f"m{n}" for n in range(1, 10))
# Signal columns present in every export and profiled by default. Models use all signal columns in the source.
SIGNAL_COLUMNS = tuple(f"v{n}" for n in range(1, 10))
NUMERIC_FEATURES = DISTANCE_COLUMNS + COUNT_COLUMNS + AGE_COLUMNS + SIGNAL_COLUMNS

DEVICE_COLUMNS = ("id_02", "devicetype", "deviceinfo")
CHECK_SCORE_COLUMNS = tuple(f"id_{n:02}" for n in range(1, 12) if n != 2)
CHECK_OUTCOME_COLUMNS = tuple(f"id_{n}" for n in range(12, 39))

# Column types for CSV exports; a full export has 339 signal columns. Unlisted columns remain strings.
EXPORT_TYPES = {
    "card1": "bigint",
    **dict.fromkeys(CODE_COLUMNS, "int"),
    **dict.fromkeys(DISTANCE_COLUMNS + COUNT_COLUMNS + AGE_COLUMNS, "double"),
    **{f"v{n}": "double" for n in range(1, 340)},
}
DELIVERY_TYPES = {
    **EXPORT_TYPES,
    "record_id": "bigint",
    "message_id": "bigint",
    "received_at": "timestamp",
}
IDENTITY_TYPES = {
    "transactionid": "bigint",
    "id_02": "bigint",
    **dict.fromkeys(CHECK_SCORE_COLUMNS, "double"),
}


def _struct(**fields: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in fields.items()])


_CATEGORY_FIELDS = dict.fromkeys(CATEGORIES, StringType())

FACT_SCHEMA = _struct(
    transactionid=LongType(),
    transactiondt=TimestampType(),
    transactionamt=DecimalType(12, 2),
    **_CATEGORY_FIELDS,
    isfraud=ShortType(),
)
FEED_SCHEMA = _struct(
    record_id=LongType(),
    received_at=TimestampType(),
    transactionid=LongType(),
    isfraud=ShortType(),
    transactiondt=LongType(),
    transactionamt=StringType(),
    card1=LongType(),
    **_CATEGORY_FIELDS,
)
MESSAGE_SCHEMA = _struct(
    message_id=LongType(), received_at=TimestampType(), payload=StringType()
)
FILES_SCHEMA = _struct(
    file_id=LongType(), file_name=StringType(), received_at=TimestampType()
)
LINES_SCHEMA = _struct(file_id=LongType(), line_no=LongType(), line_text=StringType())
