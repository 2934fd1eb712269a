"""DuckDB SQL for the expected output of each stream once all input is processed. Used by the tests."""

from cardsift.cleaning.expected_sql import (
    VALID_MESSAGES,
    CORE_COLUMNS_SQL,
    DEVICES,
    EARLIEST_RECORDS,
)
from cardsift.functions.expected_sql import (
    FACTS,
    FEED,
    FRAUD_AMOUNT,
    FRAUD_COUNTS,
    FRAUD_FIGURES,
    to_decimal_sql,
    double,
    instant,
    month,
    rounded_divide,
)
from cardsift.plans.expected_sql import FACT_UPSERT

_RECORDS = f"(SELECT *, {to_decimal_sql('transactionamt')} AS amount, {instant('transactiondt')} AS paid_at FROM {FEED})"

STREAM_INGEST = f"SELECT {CORE_COLUMNS_SQL}, record_id, {month()} AS transaction_month FROM {EARLIEST_RECORDS}"

STREAM_UPSERT_FRAUD_SUMMARY = f"""
SELECT {month()} AS transaction_month, {FRAUD_FIGURES}, {FRAUD_AMOUNT} FROM ({FACT_UPSERT}) GROUP BY 1
"""

STREAM_MESSAGE_INGEST = f"SELECT message_id, {CORE_COLUMNS_SQL} FROM {VALID_MESSAGES}"

STREAM_IDENTITY_ENRICHMENT = f"""
SELECT record_id, transactionid, card1, isfraud, source_rows IS NOT NULL AS has_identity, id_02, devicetype, deviceinfo
FROM transaction_feed LEFT JOIN {DEVICES} USING (transactionid)
"""

STREAM_DAILY_FRAUD_TOTALS = f"""
SELECT transactiondt::DATE AS transaction_date, {FRAUD_COUNTS}, count(transactionamt) AS amount_count,
       coalesce(sum(transactionamt), 0)::DECIMAL(22, 2) AS amount_sum, {FRAUD_AMOUNT}
FROM {FACTS}
GROUP BY 1
"""

STREAM_QUALITY_MONITOR = f"""
SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS n_records,
       count(*) FILTER (transactionid IS NULL OR transactiondt IS NULL OR isfraud IS NULL) AS missing_required,
       count(*) FILTER ({double("transactionamt")} IS NULL) AS null_amounts,
       count(*) FILTER ({double("transactionamt")} < 0) AS negative_amounts,
       5 * count(*) - count(productcd) - count(card4) - count(card6) - count(p_emaildomain) - count(r_emaildomain)
           AS null_categories
FROM {FEED}
GROUP BY 1
"""

STREAM_HIGH_RISK_ALERTS = f"""
SELECT DISTINCT ON (transactionid, transactiondt)
       transactionid, transactiondt, record_id, amount, card1, received_at AS alert_at
FROM {_RECORDS}
WHERE transactionid IS NOT NULL AND transactiondt IS NOT NULL AND isfraud = 1 AND amount > 1000
ORDER BY received_at, record_id
"""

STREAM_CARD_SPIKES = f"""
WITH payments AS (
    FROM {_RECORDS}
    WHERE card1 IS NOT NULL AND transactionid IS NOT NULL AND amount > 0
    QUALIFY row_number() OVER (PARTITION BY card1, transactionid ORDER BY received_at, record_id) = 1)
SELECT *, {rounded_divide("amount", "prev_amt", 15)} AS spike_ratio
FROM (SELECT record_id, transactionid, card1, amount,
             lag(amount) OVER (PARTITION BY card1 ORDER BY received_at, record_id) AS prev_amt
      FROM payments)
WHERE amount >= 10 * prev_amt
"""

STREAM_REPEATED_AMOUNTS = f"""
SELECT time_bucket(INTERVAL 10 MINUTE, paid_at) - to_minutes(back) AS window_start, card1, amount,
       count(DISTINCT transactionid) AS n_transactions
FROM (SELECT *, unnest([0, 10, 20]) AS back FROM {_RECORDS})
WHERE card1 IS NOT NULL AND amount IS NOT NULL
  AND paid_at BETWEEN received_at - INTERVAL 24 HOUR AND received_at + INTERVAL 24 HOUR
GROUP BY ALL
HAVING n_transactions >= 3
"""
