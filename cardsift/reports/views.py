"""The three views behind the fraud dashboard, and two table functions for analysts who work in SQL.

They are written in Spark SQL because the catalog stores them as text. Each view shares its SQL with the
corresponding Python function, so the two stay in sync.
"""

from pyspark.sql import DataFrame

# Casting a decimal quotient rounds it once, half away from zero. Months are in UTC regardless of the session time zone.
_FRAUD_SUMMARY = """
SELECT trunc(date_from_unix_date(int(floor(unix_seconds(transactiondt) / 86400))), 'month') AS transaction_month,
       count(*) AS total_transactions,
       sum(isfraud) AS total_fraud,
       CAST(100.0 * sum(isfraud) / count(*) AS DECIMAL(9, 2)) AS fraud_rate_pct,
       CAST(try_divide(sum(transactionamt), count(transactionamt)) AS DECIMAL(12, 2)) AS avg_transaction_amt,
       sum(if(isfraud = 1, transactionamt, 0.00)) AS total_fraud_amt
FROM {facts}
GROUP BY 1
ORDER BY 1
"""

_FRAUD_BY_CARD = """
SELECT card4 AS card_network,
       card6 AS card_type,
       count(*) AS total_transactions,
       sum(isfraud) AS total_fraud,
       CAST(100.0 * sum(isfraud) / count(*) AS DECIMAL(9, 2)) AS fraud_rate_pct,
       CAST(try_divide(sum(transactionamt), count(transactionamt)) AS DECIMAL(12, 2)) AS avg_amt,
       max(transactionamt) AS max_amt
FROM {facts}
GROUP BY ALL
ORDER BY fraud_rate_pct DESC, card_network, card_type
"""

# A percentile interpolates between two adjacent amounts, so an amount exceeds it if and only if it exceeds the lower
# one. That lower amount is located using cumulative counts, first across amount bands and then within one band.
# Banding by the square root of the amount in cents gives at most two million bands of at most two million amounts each.
_HIGH_VALUE_FRAUD = """
WITH fraud AS (
    SELECT transactionid, transactiondt, transactionamt, card4, card6, productcd, p_emaildomain
    FROM {facts}
    WHERE isfraud = 1 AND transactionamt IS NOT NULL
), amounts AS (
    SELECT transactionamt, count(*) AS n, floor(sign(transactionamt) * sqrt(100 * abs(transactionamt))) AS band
    FROM fraud
    GROUP BY transactionamt
), bands AS (
    SELECT band,
           sum(n) AS band_rows,
           95 * (sum(sum(n)) OVER () - 1) DIV 100 - sum(sum(n)) OVER (ORDER BY band) + sum(n) AS wanted
    FROM amounts
    GROUP BY band
), candidates AS (
    SELECT /*+ BROADCAST(bands) */ transactionamt,
           wanted,
           sum(n) OVER (PARTITION BY bands.band ORDER BY transactionamt) AS reached
    FROM amounts JOIN bands ON amounts.band <=> bands.band
    WHERE wanted >= 0 AND wanted < band_rows
)
SELECT *
FROM fraud
WHERE transactionamt > (SELECT min(transactionamt) FROM candidates WHERE reached > wanted)
ORDER BY transactionamt DESC, transactiondt, transactionid
"""

# Maps view names to SQL templates; {facts} is the placeholder for the source table.
VIEW_DEFINITIONS = {
    "vw_fraud_summary": _FRAUD_SUMMARY,
    "vw_fraud_by_card": _FRAUD_BY_CARD,
    "vw_high_value_fraud": _HIGH_VALUE_FRAUD,
}

_MONTH_STATS = """
SELECT day AS target_month, *
FROM (SELECT count(*) AS total_transactions,
             CAST(try_divide(100.0 * sum(isfraud), count(*)) AS DECIMAL(9, 2)) AS fraud_rate_pct
      FROM {facts}
      WHERE transaction_month = trunc(day, 'month'))
"""

_HIGH_RISK_COUNT = """
SELECT threshold AS amt_threshold, *
FROM (SELECT count(*) AS flagged_count FROM {facts} WHERE isfraud = 1 AND transactionamt > threshold)
"""

# Maps table function signatures to SQL templates over a month-partitioned table.
TABLE_FUNCTIONS = {
    "month_stats(day DATE)": _MONTH_STATS,
    "high_risk_count(threshold DECIMAL(12, 2) DEFAULT 1000)": _HIGH_RISK_COUNT,
}


def fraud_summary(facts: DataFrame) -> DataFrame:
    """Return monthly volume, fraud count and rate, mean amount and fraud loss, ordered by month."""
    return facts.sparkSession.sql(_FRAUD_SUMMARY, facts=facts)


def fraud_by_card(facts: DataFrame) -> DataFrame:
    """Return volume, fraud count and rate, and mean and max amount per card network and type, highest rate first."""
    return facts.sparkSession.sql(_FRAUD_BY_CARD, facts=facts)


def high_value_fraud(facts: DataFrame) -> DataFrame:
    """Return fraudulent transactions above the exact 95th percentile of fraud amounts, largest first."""
    return facts.sparkSession.sql(_HIGH_VALUE_FRAUD, facts=facts)
