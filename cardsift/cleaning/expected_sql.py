"""DuckDB reference SQL for cleaning, validation and deduplication, used by the tests."""

from cardsift.functions.expected_sql import (
    FEED,
    to_decimal_sql,
    double,
    instant,
    is_infinity,
    is_number,
)
from cardsift.schema import CATEGORIES, CORE_COLUMNS

CORE_COLUMNS_SQL = ", ".join(CORE_COLUMNS)

_RULES = {
    "transactionid_null": "transactionid IS NULL",
    "transactiondt_null": "transactiondt IS NULL",
    "isfraud_null": "isfraud IS NULL",
    "transactiondt_range": "transactiondt NOT BETWEEN 0 AND 18316799",
    "transactionamt_infinite": is_infinity("transactionamt"),
    "transactionamt_overflow": f"{is_number('transactionamt')} AND {to_decimal_sql('transactionamt')} IS NULL",
    "productcd_length": "length(productcd) > 10",
    "card4_length": "length(card4) > 20",
    "card6_length": "length(card6) > 20",
    "p_emaildomain_length": "length(p_emaildomain) > 100",
    "r_emaildomain_length": "length(r_emaildomain) > 100",
}


def valid_rows_sql(source: str) -> str:
    """Build a subquery that returns the cleaned source rows that pass validation."""
    categories = ", ".join(
        f"nullif(coalesce({name}, 'unknown'), '') AS {name}" for name in CATEGORIES
    )
    return f"""(
        SELECT * REPLACE (
            {instant("transactiondt")} AS transactiondt, {to_decimal_sql("transactionamt")} AS transactionamt, {categories})
        FROM (FROM {source} WHERE ({" OR ".join(_RULES.values())}) IS NOT TRUE))"""


def deduplicate_sql(source: str, order_by: str) -> str:
    """Build a subquery that keeps the first row per key, sorted by ``order_by``."""
    return f"(FROM {source} QUALIFY row_number() OVER (PARTITION BY transactionid, transactiondt ORDER BY {order_by}) = 1)"


EARLIEST_RECORDS = deduplicate_sql(valid_rows_sql(FEED), "received_at, record_id")
LATEST_RECORDS = deduplicate_sql(
    valid_rows_sql(FEED), "received_at DESC, record_id DESC"
)

UNAMBIGUOUS_EXPORT = f"""(
    FROM (SELECT DISTINCT {CORE_COLUMNS_SQL} FROM {valid_rows_sql("raw_transactions")})
    QUALIFY count(*) OVER (PARTITION BY transactionid, transactiondt) = 1)"""

_JSON_INTEGER_FIELDS = ", ".join(
    f"CASE WHEN json_type(j, '{name}') LIKE '%INT' THEN try_cast(j ->> '{name}' AS {sql_type}) END AS {name.lower()}"
    for name, sql_type in (
        ("TransactionID", "BIGINT"),
        ("TransactionDT", "BIGINT"),
        ("isFraud", "SMALLINT"),
    )
)
VALID_MESSAGES = valid_rows_sql(f"""(
    SELECT message_id, received_at, {_JSON_INTEGER_FIELDS}, j ->> 'TransactionAmt' AS transactionamt,
           j ->> 'ProductCD' AS productcd, j ->> 'card4' AS card4, j ->> 'card6' AS card6,
           j ->> 'P_emaildomain' AS p_emaildomain, j ->> 'R_emaildomain' AS r_emaildomain
    FROM (SELECT *, try_cast(payload AS JSON) AS j FROM payment_messages))""")

DEVICES = """(
    SELECT *, count(*) OVER (PARTITION BY transactionid) AS source_rows
    FROM (SELECT transactionid, id_02, coalesce(nullif(devicetype, ''), 'unknown') AS devicetype,
                 coalesce(nullif(deviceinfo, ''), 'unknown') AS deviceinfo
          FROM raw_identity)
    QUALIFY row_number() OVER (PARTITION BY transactionid ORDER BY id_02 NULLS LAST, devicetype, deviceinfo) = 1)"""

TRANSFORM_TRANSACTIONS = f"""
SELECT record_id, transactionid, {instant("transactiondt")} AS transactiondt,
       {double("transactionamt")} AS transactionamt,
       {", ".join(f"coalesce({name}, 'unknown') AS {name}" for name in CATEGORIES)}, isfraud, card1
FROM transaction_feed
WHERE transactionid IS NOT NULL AND isfraud IS NOT NULL
"""

CONTRACT_VIOLATIONS = " UNION ALL ".join(
    f"SELECT '{name}' AS rule_name, count(*) AS violations, count(*) = 0 AS passed FROM transaction_feed WHERE {rule}"
    for name, rule in _RULES.items()
)
