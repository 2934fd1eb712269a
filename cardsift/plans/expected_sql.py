"""DuckDB SQL queries that define the expected output of the batch jobs, for use in tests."""

from cardsift.cleaning.expected_sql import (
    VALID_MESSAGES,
    CORE_COLUMNS_SQL,
    DEVICES,
    EARLIEST_RECORDS,
    LATEST_RECORDS,
    UNAMBIGUOUS_EXPORT,
    valid_rows_sql,
    deduplicate_sql,
)
from cardsift.functions.expected_sql import (
    FACTS,
    FEED,
    FRAUD_FIGURES,
    to_decimal_sql,
    double,
    instant,
    month,
    rounded_divide,
)
from cardsift.reports.expected_sql import fraud_summary_sql
from cardsift.schema import CATEGORIES, CORE_HEADERS
from cardsift.sources.expected_sql import (
    CSV_EXTRACT,
    SOURCE_FILE_VALIDATION,
    SPLIT_LINES,
)

_ID = f"try_cast(trunc({to_decimal_sql('transactionid', '38, 12')}) AS BIGINT)"
_FLAG = f"try_cast(trunc({to_decimal_sql('isfraud', '38, 12')}) AS SMALLINT)"
_TIME = instant(to_decimal_sql("transactiondt", "25, 6"))

# Excludes the duration, which is nondeterministic.
FILE_OUTCOMES = f"""
WITH judged AS (
    SELECT file_id, file_name AS source, n_rows,
           CASE WHEN file_id IN (SELECT file_id FROM {SPLIT_LINES} WHERE fields IS NULL OR len(fields) > len(header))
                THEN 'unreadable'
                WHEN n_rows = 0 THEN 'empty'
                WHEN n_columns < 2 THEN 'too_few_columns'
                WHEN missing_columns <> '' THEN 'missing_columns'
                WHEN file_id IN (SELECT file_id FROM ({CSV_EXTRACT})
                                 WHERE {_ID} IS NULL OR {_FLAG} IS NULL
                                    OR (transactiondt IS NOT NULL AND {_TIME} IS NULL))
                THEN 'bad_value' END AS failure
    FROM source_files JOIN ({SOURCE_FILE_VALIDATION}) USING (file_id))
SELECT file_id, source, if(failure IS NULL, 'success', 'failed') AS status, failure,
       if(failure IN ('unreadable', 'empty', 'too_few_columns'), 0, n_rows) AS rows_extracted,
       if(failure IS NULL, n_rows, 0) AS rows_loaded
FROM judged
"""

_FILE_CATEGORIES = ", ".join(
    f"CASE WHEN list_contains(header, '{name}') THEN coalesce({name}, 'unknown') END AS {name.lower()}"
    for name in CORE_HEADERS
    if name.lower() in CATEGORIES
)

CSV_FILES_LOAD = f"""
SELECT file_id, line_no, {_ID} AS transactionid, {_TIME} AS transactiondt,
       {double("transactionamt")} AS transactionamt, {_FILE_CATEGORIES}, {_FLAG} AS isfraud
FROM ({CSV_EXTRACT}) JOIN (SELECT file_id, header FROM {SPLIT_LINES} WHERE is_header) USING (file_id)
WHERE file_id IN (SELECT file_id FROM ({FILE_OUTCOMES}) WHERE status = 'success')
"""

IDENTITY_LOAD = f"SELECT * FROM {DEVICES}"

IDENTITY_ENRICHED_LOAD = f"""
SELECT transactionid, {instant("transactiondt")} AS transactiondt, {to_decimal_sql("transactionamt")} AS transactionamt,
       card1, isfraud, source_rows IS NOT NULL AS has_identity, id_02, devicetype, deviceinfo
FROM raw_transactions LEFT JOIN {DEVICES} USING (transactionid)
"""

PARTITIONED_FACT_LOAD = (
    f"SELECT *, {month()} AS transaction_month FROM {UNAMBIGUOUS_EXPORT}"
)

MONTH_PARTITION_RELOAD = f"""
SELECT {CORE_COLUMNS_SQL}, {month()} AS transaction_month FROM {FACTS} WHERE transaction_month <> DATE '2018-01-01'
UNION ALL
{PARTITIONED_FACT_LOAD} WHERE transaction_month = DATE '2018-01-01'
"""

FACT_APPEND_LOAD = f"""
SELECT {CORE_COLUMNS_SQL}, false AS appended FROM {FACTS}
UNION ALL
SELECT {CORE_COLUMNS_SQL}, true FROM {EARLIEST_RECORDS} ANTI JOIN {FACTS} USING (transactionid, transactiondt)
"""

FACT_UPSERT = f"""
WITH stored AS (SELECT {CORE_COLUMNS_SQL} FROM {FACTS}), sent AS (SELECT {CORE_COLUMNS_SQL} FROM {LATEST_RECORDS})
SELECT *, 'unchanged' AS change_kind FROM stored ANTI JOIN sent USING (transactionid, transactiondt)
UNION ALL
SELECT *, 'unchanged' FROM (FROM sent INTERSECT FROM stored)
UNION ALL
SELECT *, 'updated' FROM (FROM sent EXCEPT FROM stored) SEMI JOIN stored USING (transactionid, transactiondt)
UNION ALL
SELECT *, 'inserted' FROM sent ANTI JOIN stored USING (transactionid, transactiondt)
"""

MULTI_SOURCE_LOAD = f"""
SELECT {CORE_COLUMNS_SQL}, source, (count(*) OVER (PARTITION BY transactionid, transactiondt))::INT AS n_sources
FROM (SELECT {CORE_COLUMNS_SQL}, 'core' AS source, 1 AS place FROM {UNAMBIGUOUS_EXPORT}
      UNION ALL SELECT {CORE_COLUMNS_SQL}, 'cards', 2 FROM {LATEST_RECORDS}
      UNION ALL SELECT {CORE_COLUMNS_SQL}, 'instant', 3 FROM {deduplicate_sql(VALID_MESSAGES, "received_at DESC, message_id DESC")})
QUALIFY place = min(place) OVER (PARTITION BY transactionid, transactiondt)
"""

NIGHTLY_LOAD_REFRESH_STATS = f"""
SELECT *, transaction_month IN (SELECT {month()} FROM {LATEST_RECORDS}) AS refreshed
FROM (SELECT {month()} AS transaction_month, {FRAUD_FIGURES} FROM ({FACT_UPSERT}) GROUP BY 1)
"""

DAILY_LOADS_RESUME = f"""
WITH taken AS (
    SELECT record_id, (transactionid, transactiondt) AS key,
           stored.isfraud IS NULL
               AND received_at::DATE = min(received_at::DATE) OVER (PARTITION BY transactionid, transactiondt) AS is_new
    FROM {valid_rows_sql(FEED)} LEFT JOIN {FACTS} AS stored USING (transactionid, transactiondt)
), days AS (
    SELECT received_at::DATE AS run_date, count(*) AS rows_extracted, count(*) - count(is_new) AS rows_rejected,
           count(DISTINCT key) FILTER (is_new) AS keys_inserted, count(DISTINCT key) FILTER (NOT is_new) AS keys_matched
    FROM {FEED} LEFT JOIN taken USING (record_id)
    GROUP BY 1)
SELECT *, ((SELECT count(*) FROM fact_transactions) + sum(keys_inserted) OVER (ORDER BY run_date))::BIGINT AS table_rows
FROM days
"""

_REPAIRED_FEED = f"""(
    SELECT * REPLACE (
        transactiondt - if(transactiondt BETWEEN 1512086400 AND 1530403199, 1512086400, 0) AS transactiondt)
    FROM {FEED})"""

QUARANTINE_READMISSION = f"""
WITH sent AS (SELECT {CORE_COLUMNS_SQL} FROM {deduplicate_sql(valid_rows_sql(_REPAIRED_FEED), "received_at DESC, record_id DESC")})
SELECT {CORE_COLUMNS_SQL} FROM {FACTS} ANTI JOIN sent USING (transactionid, transactiondt)
UNION ALL
FROM sent
"""

FACT_COMPACTION = f"SELECT {CORE_COLUMNS_SQL}, {month()} AS transaction_month FROM ({FACT_APPEND_LOAD})"

FACT_LOAD_AND_SEARCH = f"""
WITH merged AS (SELECT {CORE_COLUMNS_SQL} FROM ({FACT_UPSERT}))
SELECT 'fraud_week' AS search_name, * FROM merged
WHERE isfraud = 1 AND transactiondt >= '2018-05-28' AND transactiondt < '2018-06-04'
UNION ALL
SELECT 'one_night', * FROM merged WHERE transactiondt >= '2018-06-15' AND transactiondt < '2018-06-15 06:00:00'
UNION ALL
SELECT 'network_fraud', * FROM merged WHERE isfraud = 1 AND transactionamt > 1000 AND card4 = 'velora'
"""

FACT_RETENTION = f"""
WITH merged AS (SELECT {CORE_COLUMNS_SQL}, {month()} AS transaction_month FROM ({FACT_UPSERT}))
SELECT table_version, transaction_month, table_version = 3 AS is_live, count(*) AS n_rows,
       sum(isfraud)::BIGINT AS total_fraud, coalesce(sum(transactionamt), 0)::DECIMAL(22, 2) AS amount_sum
FROM (SELECT 2 AS table_version, * FROM merged
      UNION ALL SELECT 3, * FROM merged WHERE transaction_month <> DATE '2018-01-01'
      UNION ALL SELECT 3, * FROM ({PARTITIONED_FACT_LOAD}) WHERE transaction_month = DATE '2018-01-01')
GROUP BY ALL
"""

TRANSACTION_HISTORY = f"""
WITH starts AS (
    SELECT * FROM (SELECT {CORE_COLUMNS_SQL}, received_at, record_id FROM {valid_rows_sql(FEED)}
                   UNION ALL SELECT {CORE_COLUMNS_SQL}, NULL, NULL FROM {FACTS})
    WINDOW trail AS (PARTITION BY transactionid, transactiondt ORDER BY received_at NULLS FIRST, record_id)
    QUALIFY ({CORE_COLUMNS_SQL}) IS DISTINCT FROM lag(({CORE_COLUMNS_SQL})) OVER trail)
SELECT {CORE_COLUMNS_SQL}, (row_number() OVER trail)::INT AS version_no, record_id,
       received_at AS valid_from, lead(received_at) OVER trail AS valid_to
FROM starts
WINDOW trail AS (PARTITION BY transactionid, transactiondt ORDER BY received_at NULLS FIRST, record_id)
"""

_RESTATED_FIGURES = ", ".join(
    f"""count(*) FILTER ({state}) AS transactions_{state}, count(*) FILTER ({state} AND isfraud = 1) AS fraud_{state},
        {rounded_divide(f"100 * fraud_{state}", f"transactions_{state}", 9)} AS fraud_rate_pct_{state},
        coalesce(sum(transactionamt) FILTER ({state} AND isfraud = 1), 0)::DECIMAL(22, 2) AS fraud_amt_{state}"""
    for state in ("reported", "now")
)

FRAUD_RESTATEMENT = f"""
SELECT {month()} AS transaction_month, {_RESTATED_FIGURES}
FROM (SELECT *, valid_to IS NULL AS now,
             coalesce(valid_from <= '2018-06-15', true) AND coalesce(valid_to > '2018-06-15', true) AS reported
      FROM ({TRANSACTION_HISTORY}))
GROUP BY 1
"""

PARTITION_COUNTS = f"""
SELECT first_day::DATE AS transaction_month, count(transactiondt) AS n_rows,
       min(transactiondt) AS first_at, max(transactiondt) AS last_at
FROM range(DATE '2017-12-01', DATE '2018-07-01', INTERVAL 1 MONTH) AS months(first_day)
LEFT JOIN {FACTS} ON {month()} = first_day
GROUP BY 1
"""

EXPORT_TO_FRAUD_VIEWS = fraud_summary_sql(UNAMBIGUOUS_EXPORT)

HIGH_RISK_REVIEW_QUEUE = f"SELECT {CORE_COLUMNS_SQL} FROM {FACTS} WHERE isfraud = 1 AND transactionamt > 1000"
