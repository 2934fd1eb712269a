"""DuckDB reference queries for testing the reports, using whole-table windows and sorted lists."""

from itertools import combinations

from cardsift.cleaning.expected_sql import CORE_COLUMNS_SQL, DEVICES, LATEST_RECORDS
from cardsift.functions.expected_sql import (
    FACTS,
    FEED,
    FRAUD_AMOUNT,
    FRAUD_COUNTS,
    FRAUD_FIGURES,
    FRAUD_RATE,
    MEAN_AMOUNT,
    to_decimal_sql,
    double,
    instant,
    month,
    rounded_divide,
)
from cardsift.schema import CATEGORIES, MATCH_COLUMNS, NUMERIC_FEATURES

_FACTS_WITH_MONTH = f"(SELECT *, {month()} AS transaction_month FROM {FACTS})"
_FRAUD = f"(FROM {_FACTS_WITH_MONTH} WHERE isfraud = 1)"
_NETWORK_WINDOW = "(PARTITION BY card4 ORDER BY transactiondt, transactionid)"


def _percentile(percent: int) -> str:
    """Return a SQL aggregate for an interpolated percentile of the amounts, using exact decimal arithmetic."""
    sorted_amounts = "(list(transactionamt ORDER BY transactionamt NULLS LAST))"
    scaled_index = f"({percent} * (count(transactionamt) - 1))"
    lower = f"{sorted_amounts}[{scaled_index} // 100 + 1]"
    upper = f"{sorted_amounts}[({scaled_index} + 99) // 100 + 1]"
    return f"({lower} + ({upper} - {lower}) * ({scaled_index} % 100) * 0.01)"


def fraud_summary_sql(relation: str) -> str:
    """Return the monthly fraud summary query for the fact rows in ``relation``."""
    return f"""
    SELECT {month()} AS transaction_month, {FRAUD_FIGURES}, {MEAN_AMOUNT} AS avg_transaction_amt,
           sum(if(isfraud = 1, transactionamt, 0))::DECIMAL(22, 2) AS total_fraud_amt
    FROM {relation} GROUP BY 1 ORDER BY 1"""


FRAUD_SUMMARY = fraud_summary_sql(FACTS)

FRAUD_BY_CARD = f"""
SELECT card4 AS card_network, card6 AS card_type, {FRAUD_FIGURES}, {MEAN_AMOUNT} AS avg_amt,
       max(transactionamt) AS max_amt
FROM {FACTS} GROUP BY 1, 2 ORDER BY fraud_rate_pct DESC
"""

_THRESHOLD = f"(SELECT {_percentile(95)} FROM {_FRAUD})"

HIGH_VALUE_FRAUD = f"""
SELECT transactionid, transactiondt, transactionamt, card4, card6, productcd, p_emaildomain
FROM {_FRAUD} WHERE transactionamt > {_THRESHOLD} ORDER BY transactionamt DESC
"""

_LOSSES = f"(FROM {_FRAUD} WHERE transactionamt > 0)"

RISK_THRESHOLD_SWEEP = " UNION ALL ".join(f"""
    SELECT {threshold}::DECIMAL(12, 2) AS amt_threshold, count(*) FILTER (transactionamt > {threshold}) AS flagged_count,
           sum(if(transactionamt > {threshold}, transactionamt, 0))::DECIMAL(22, 2) AS flagged_amt,
           {rounded_divide("100 * flagged_count", "count(*)", 9)} AS case_share_pct,
           {rounded_divide("100 * flagged_amt", "sum(transactionamt)", 9)} AS loss_share_pct,
           (SELECT count(*) FILTER (transactionamt > {threshold}) AS n FROM {_LOSSES}
            GROUP BY transactiondt::DATE ORDER BY n DESC LIMIT 1) AS busiest_day_cases
    FROM {_LOSSES}
    HAVING count(*) > 0""" for threshold in (50, 100, 250, 500, 1000, 2500, 5000))

HIGH_VALUE_SUMMARY = f"""
SELECT {_THRESHOLD}::DOUBLE AS threshold, count(*) AS n_cases, {MEAN_AMOUNT} AS avg_amt FROM ({HIGH_VALUE_FRAUD})
"""

HIGH_VALUE_FRAUD_BY_SEGMENT = f"""
SELECT transactionid, transactiondt, transactionamt, f.transaction_month, f.card4, exact::DOUBLE AS threshold
FROM {_FRAUD} AS f
JOIN (SELECT transaction_month, card4, {_percentile(95)} AS exact FROM {_FRAUD} GROUP BY 1, 2) AS t
  ON f.transaction_month = t.transaction_month AND f.card4 IS NOT DISTINCT FROM t.card4
WHERE transactionamt > exact
"""

AMOUNT_OUTLIERS = f"""
SELECT transactionid, transactiondt, transactionamt, f.productcd, isfraud,
       (q1 - 3 * (q3 - q1))::DECIMAL(16, 4) AS lower_fence, (q3 + 3 * (q3 - q1))::DECIMAL(16, 4) AS upper_fence
FROM {FACTS} AS f
JOIN (SELECT productcd, {_percentile(25)} AS q1, {_percentile(75)} AS q3 FROM {FACTS} GROUP BY 1) AS q
  ON f.productcd IS NOT DISTINCT FROM q.productcd
WHERE transactionamt < lower_fence OR transactionamt > upper_fence
"""

MONTH_STATS = f"""
SELECT DATE '2018-01-01' AS target_month, count(*) AS total_transactions, {FRAUD_RATE}
FROM {_FACTS_WITH_MONTH} WHERE transaction_month = DATE '2018-01-01'
"""

FACT_PERIOD_SCAN = f"SELECT {CORE_COLUMNS_SQL} FROM {_FACTS_WITH_MONTH} WHERE transaction_month = DATE '2017-12-01'"

HIGH_RISK_COUNT = f"""
SELECT 1000::DECIMAL(12, 2) AS amt_threshold, count(*) AS flagged_count FROM {_FRAUD} WHERE transactionamt > 1000
"""

AVG_FRAUD_AMOUNT_BY_MONTH = f"""
SELECT transaction_month, count(*) AS fraud_cases, {MEAN_AMOUNT} AS avg_fraud_amt FROM {_FRAUD} GROUP BY 1
"""

DAILY_FRAUD_EXPOSURE = f"""
SELECT *, (sum(total_fraud) OVER so_far)::BIGINT AS mtd_fraud,
       (sum(fraud_amt) OVER so_far)::DECIMAL(22, 2) AS mtd_fraud_amt,
       {rounded_divide("100 * sum(total_fraud) OVER recent", "sum(total_transactions) OVER recent", 9)} AS fraud_rate_7d_pct
FROM (SELECT transactiondt::DATE AS transaction_date, {FRAUD_COUNTS}, {FRAUD_AMOUNT} FROM {FACTS} GROUP BY 1)
WINDOW so_far AS (PARTITION BY {month("transaction_date")} ORDER BY transaction_date),
       recent AS (ORDER BY transaction_date RANGE INTERVAL 6 DAYS PRECEDING)
"""

FRAUD_BY_HOUR_WEEKDAY = f"""
SELECT isodow(transactiondt)::INT AS day_of_week, hour(transactiondt)::INT AS hour_of_day, {FRAUD_FIGURES}
FROM {FACTS} GROUP BY 1, 2
"""

TOP_FRAUD_PER_MONTH = f"""
SELECT *, rank() OVER (PARTITION BY transaction_month ORDER BY transactionamt DESC NULLS FIRST) AS rank_in_month
FROM {_FRAUD} QUALIFY rank_in_month <= 5 ORDER BY transaction_month, rank_in_month
"""

REPEATED_AMOUNTS = f"""
SELECT transaction_month, transactionamt, count(*) AS n_cases,
       min(transactiondt) AS first_at, max(transactiondt) AS last_at
FROM {_FRAUD} WHERE transactionamt IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 2
"""

AMOUNT_HISTOGRAM = f"""
SELECT coalesce(len([edge FOR edge IN edges IF edge <= transactionamt]) + 0 * transactionamt, -1)::INT AS band,
       if(band > 0, edges[band], NULL) AS lower_amt, if(band >= 0, edges[band + 1], NULL) AS upper_amt, {FRAUD_FIGURES}
FROM (SELECT *, [0, 1, 5, 10, 25, 50, 100, 250, 500, 1000, 2500, 5000]::DECIMAL(12, 2)[] AS edges FROM {FACTS})
GROUP BY band, edges
"""

LAG_SPIKE = f"""
SELECT *, transactionamt - prev_transaction_amt AS amt_delta,
       {rounded_divide("transactionamt", "prev_transaction_amt", 15)} AS amt_ratio_vs_prev
FROM (SELECT transactionid, transactiondt, transactionamt, card4, isfraud,
             lag(transactionamt) OVER {_NETWORK_WINDOW} AS prev_transaction_amt
      FROM {FACTS} WHERE card4 <> 'unknown')
"""

LEAD_PROBE = f"""
SELECT transactionid, transactiondt, transactionamt, card4, isfraud,
       lead(transactionamt) OVER {_NETWORK_WINDOW} AS next_transaction_amt,
       lead(isfraud) OVER {_NETWORK_WINDOW} AS next_is_fraud
FROM {FACTS} WHERE card4 <> 'unknown'
"""

RUNNING_FRAUD = f"""
SELECT transactionid, transactiondt, transactionamt, isfraud,
       (sum(if(isfraud = 1, transactionamt, 0)) OVER so_far)::DECIMAL(22, 2) AS cumulative_fraud_amt,
       (sum(isfraud) OVER so_far)::BIGINT AS running_fraud_count
FROM {FACTS}
WINDOW so_far AS (ORDER BY transactiondt, transactionid ROWS UNBOUNDED PRECEDING)
"""

FRAUD_SPIKE_TOP20 = f"""
SELECT *, {rounded_divide("transactionamt", "prev_amt", 15)} AS spike_ratio
FROM (SELECT transactionid, transactiondt, transactionamt, lag(transactionamt) OVER {_NETWORK_WINDOW} AS prev_amt
      FROM {_FRAUD})
ORDER BY spike_ratio DESC NULLS LAST, transactiondt, transactionid
LIMIT 20
"""

_PAYMENTS = f"""(
    SELECT card1, transactiondt, transactionid, max({to_decimal_sql("transactionamt")}) AS amount, max(isfraud) AS isfraud
    FROM raw_transactions WHERE card1 IS NOT NULL AND transactiondt IS NOT NULL GROUP BY ALL)"""

PROBE_THEN_FRAUD = f"""
SELECT card1, transactiondt, transactionid, amount AS probe_amt, lead(transactionid) OVER card AS fraud_transactionid,
       lead(amount) OVER card AS fraud_amt, lead(transactiondt) OVER card - transactiondt AS gap_seconds
FROM {_PAYMENTS}
WINDOW card AS (PARTITION BY card1 ORDER BY transactiondt, transactionid)
QUALIFY amount > 0 AND amount <= 10 AND lead(isfraud) OVER card = 1 AND fraud_amt >= 100 AND gap_seconds <= 3600
"""

CARD_VELOCITY = f"""
SELECT card1, transactiondt, transactionid, amount,
       count(*) OVER (card RANGE BETWEEN 3600 PRECEDING AND 1 PRECEDING) AS n_hour,
       count(*) OVER (card RANGE BETWEEN 86400 PRECEDING AND 1 PRECEDING) AS n_day,
       coalesce(sum(amount) OVER (card RANGE BETWEEN 86400 PRECEDING AND 1 PRECEDING), 0)::DECIMAL(22, 2) AS amt_day,
       transactiondt - max(transactiondt) OVER (card RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           AS seconds_since_prev
FROM {_PAYMENTS}
WINDOW card AS (PARTITION BY card1 ORDER BY transactiondt)
"""

CARD_TESTING_BURSTS = f"""
WITH gaps AS (
    SELECT *, transactiondt - lag(transactiondt) OVER (PARTITION BY card1, amount ORDER BY transactiondt) AS gap
    FROM {_PAYMENTS} WHERE amount IS NOT NULL)
SELECT card1, amount, min(transactiondt) AS first_dt, max(transactiondt) AS last_dt,
       count(*) AS n_payments, count(*) FILTER (isfraud = 1) AS n_fraud
FROM (SELECT *, count(*) FILTER (gap > 600) OVER (PARTITION BY card1, amount ORDER BY transactiondt) AS run FROM gaps)
GROUP BY card1, amount, run
HAVING count(*) >= 3
"""

DASHBOARD_CROSS_FILTER = f"""
SELECT grouping(transaction_month, card4, card6, productcd)::INT AS rolled_up,
       transaction_month, card4, card6, productcd, {FRAUD_FIGURES}, {MEAN_AMOUNT} AS avg_amt, {FRAUD_AMOUNT}
FROM {_FACTS_WITH_MONTH}
GROUP BY CUBE (transaction_month, card4, card6, productcd)
HAVING count(*) > 0
"""

FRAUD_TREND_BY_CARD = f"""
WITH segments AS (SELECT transaction_month, card4, card6, {FRAUD_FIGURES} FROM {_FACTS_WITH_MONTH} GROUP BY 1, 2, 3)
SELECT this.*, prior.fraud_rate_pct AS prev_rate_pct,
       (this.fraud_rate_pct - prior.fraud_rate_pct)::DECIMAL(9, 2) AS change_points,
       rank() OVER (PARTITION BY this.transaction_month ORDER BY this.fraud_rate_pct DESC) AS rank_in_month
FROM segments AS this
LEFT JOIN segments AS prior
  ON prior.transaction_month + INTERVAL 1 MONTH = this.transaction_month
 AND prior.card4 IS NOT DISTINCT FROM this.card4 AND prior.card6 IS NOT DISTINCT FROM this.card6
"""

_DOMAIN = (
    "coalesce(nullif(translate(trim({}, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ''), "
    "'unknown')"
)

FRAUD_RATE_ALERTS = f"""
WITH days AS (
    SELECT transactiondt::DATE AS transaction_date, card4, card6, {FRAUD_FIGURES} FROM {FACTS} GROUP BY 1, 2, 3
), compared AS (
    SELECT day.*, sum(past.total_transactions) AS n, sum(past.total_fraud) AS fraud
    FROM days AS day JOIN days AS past
      ON day.card4 IS NOT DISTINCT FROM past.card4 AND day.card6 IS NOT DISTINCT FROM past.card6
     AND day.transaction_date - past.transaction_date BETWEEN 1 AND 28
    GROUP BY ALL)
SELECT * EXCLUDE (n, fraud, p), {rounded_divide("100 * fraud", "n", 9)} AS usual_rate_pct,
       (total_fraud / total_transactions - fraud / n) / sqrt(p * (1 - p) * (1 / total_transactions + 1 / n)) AS z_score
FROM (SELECT *, (total_fraud + fraud) / (total_transactions + n) AS p FROM compared WHERE p > 0 AND p < 1)
WHERE total_fraud >= 3 AND z_score >= 3
"""

FRAUD_BY_EMAIL_DOMAIN = f"""
SELECT payer_domain,
       CASE WHEN 'unknown' IN (payer_domain, payee) THEN 'unknown'
            WHEN payer_domain = payee THEN 'same' ELSE 'other' END AS receiver,
       {FRAUD_FIGURES}, {FRAUD_AMOUNT}
FROM (SELECT *, {_DOMAIN.format("p_emaildomain")} AS payer_domain, {_DOMAIN.format("r_emaildomain")} AS payee
      FROM {FACTS})
GROUP BY 1, 2
"""

FRAUD_BY_DEVICE = f"""
SELECT source_rows IS NOT NULL AS has_identity, devicetype, deviceinfo, {FRAUD_FIGURES}
FROM (SELECT transactionid, max(isfraud) AS isfraud FROM raw_transactions GROUP BY 1)
LEFT JOIN {DEVICES} USING (transactionid)
GROUP BY 1, 2, 3
"""

DQ_COUNTS = f"""
SELECT count(*) AS total_rows, count(*) - count(amount) AS null_amounts,
       count(*) FILTER (amount < 0) AS negative_amounts,
       {", ".join(f"count(*) - count({name}) AS null_{name}" for name in CATEGORIES)}
FROM (SELECT *, {double("transactionamt")} AS amount FROM raw_transactions)
"""

AMOUNT_ANOMALIES = f"""
SELECT transactionid, transactiondt, transactionamt AS amount_text, {double("transactionamt")} AS amount,
       CASE WHEN amount_text IS NULL THEN 'missing' WHEN amount IS NULL THEN 'unreadable'
            WHEN isinf(amount) THEN 'infinite' WHEN amount < 0 THEN 'negative' END AS anomaly
FROM raw_transactions
WHERE anomaly IS NOT NULL
"""

DUPLICATE_KEYS = f"""
SELECT transactionid, transactiondt, count(*) AS n_rows, count(DISTINCT ({CORE_COLUMNS_SQL})) AS n_versions
FROM raw_transactions WHERE transactiondt IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1
"""

OUT_OF_RANGE_ROWS = f"""
SELECT transactionid, transactiondt, if(transactiondt < 0, 'before', 'after') AS side,
       {month(instant("transactiondt"))} AS needed_month
FROM raw_transactions WHERE transactiondt NOT BETWEEN 0 AND 18316799
"""

FEED_RECONCILIATION = f"""
SELECT {month()} AS transaction_month,
       count(*) FILTER (sent.isfraud IS NULL) AS only_stored, count(*) FILTER (stored.isfraud IS NULL) AS only_feed,
       count(sent.isfraud = stored.isfraud) AS in_both,
       count(sent.isfraud = stored.isfraud) FILTER (sent.transactionamt IS DISTINCT FROM stored.transactionamt)
           AS amount_changed,
       count(*) FILTER (sent.isfraud <> stored.isfraud) AS flag_changed,
       coalesce(sum(coalesce(sent.transactionamt, 0) - coalesce(stored.transactionamt, 0))
                FILTER ((sent.isfraud = stored.isfraud) IS NOT NULL), 0)::DECIMAL(22, 2) AS amount_difference
FROM {FACTS} AS stored FULL JOIN {LATEST_RECORDS} AS sent USING (transactionid, transactiondt)
GROUP BY 1
"""

LATE_ARRIVAL_REPORT = f"""
SELECT received_at::DATE AS received_date, count(*) AS n_records, count(*) - count(transactiondt) AS no_time,
       count(*) FILTER (delay < 0) AS ahead, count(*) FILTER (delay > 3600000000) AS over_hour,
       count(*) FILTER (delay > 86400000000) AS over_day, count(*) FILTER (delay > 604800000000) AS over_week,
       count(*) FILTER (micros < epoch_us({month("received_at")})) AS earlier_month
FROM (SELECT *, (transactiondt::HUGEINT + 1512086400) * 1000000 AS micros, epoch_us(received_at) - micros AS delay
      FROM {FEED})
GROUP BY 1
"""

IDENTITY_COVERAGE = """
SELECT e.n IS NOT NULL AS in_export, f.n IS NOT NULL AS in_feed, i.n IS NOT NULL AS in_identity, count(*) AS n_ids,
       coalesce(sum(i.n), 0)::BIGINT AS identity_rows, count(*) FILTER (i.n > 1) AS repeated_ids
FROM (SELECT transactionid, count(*) AS n FROM raw_transactions GROUP BY 1) AS e
FULL JOIN (SELECT transactionid, count(*) AS n FROM transaction_feed GROUP BY 1) AS f USING (transactionid)
FULL JOIN (SELECT transactionid, count(*) AS n FROM raw_identity GROUP BY 1) AS i USING (transactionid)
WHERE transactionid IS NOT NULL
GROUP BY ALL
"""

COLUMN_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, column_name, figures[1] AS n_rows, figures[1] - figures[2] AS n_null,
           {rounded_divide("100 * n_null", "n_rows", 9)} AS null_pct, figures[3] AS n_distinct
    FROM (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM {table})
    UNPIVOT (figures FOR column_name IN (COLUMNS(*)))"""
    for table in ("raw_transactions", "raw_identity")
)

_NUMBERS = f"""(
    SELECT CASE WHEN isfinite(COLUMNS(*)::DOUBLE) THEN COLUMNS(*)::DOUBLE END
    FROM (SELECT isfraud, {to_decimal_sql("transactionamt")} AS amount, {", ".join(NUMERIC_FEATURES)}
          FROM raw_transactions))"""

NUMERIC_PROFILE = f"""
SELECT feature, isfraud::SMALLINT AS isfraud, count(*) AS n_values, count(*) FILTER (x = 0) AS n_zero,
       min(x) AS min_value, max(x) AS max_value, avg(x) AS mean_value, stddev_samp(x) AS std_value,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75
FROM {_NUMBERS} UNPIVOT (x FOR feature IN (COLUMNS(* EXCLUDE (isfraud))))
GROUP BY ALL
"""

CATEGORY_TOP_VALUES = f"""
SELECT column_name,
       (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category_value))::INT AS value_rank,
       category_value, {FRAUD_FIGURES}
FROM (SELECT isfraud, {", ".join(f"coalesce({name}, 'unknown') AS {name}" for name in CATEGORIES + MATCH_COLUMNS)}
      FROM raw_transactions)
UNPIVOT (category_value FOR column_name IN (COLUMNS(* EXCLUDE (isfraud))))
GROUP BY column_name, category_value
QUALIFY value_rank <= 10
"""

_PAIRS = ", ".join(
    f"{{feature_a: '{a}', feature_b: '{b}', n_pairs: regr_count({a}, {b})::BIGINT, r: corr({a}, {b})}}"
    for a, b in combinations(sorted(("amount", "isfraud", *NUMERIC_FEATURES)), 2)
)

FEATURE_CORRELATIONS = f"""
SELECT feature_a, feature_b, n_pairs, CASE WHEN isfinite(r) THEN r END AS correlation
FROM (SELECT unnest([{_PAIRS}], recursive := true) FROM {_NUMBERS})
"""

_CARD_GRAPH = """
uses AS (
    SELECT DISTINCT card1, id_02 FROM raw_transactions JOIN raw_identity USING (transactionid)
    WHERE card1 IS NOT NULL AND id_02 IS NOT NULL
), cards AS (
    SELECT card1, bool_or(isfraud = 1) AS hit FROM raw_transactions SEMI JOIN uses USING (card1) GROUP BY 1
), links AS (
    SELECT DISTINCT a.card1, b.card1 AS other FROM uses AS a JOIN uses AS b USING (id_02)
)"""

CARD_DEVICE_RINGS = f"""
WITH RECURSIVE {_CARD_GRAPH}, rings(card1, ring_id) USING KEY (card1) AS (
    SELECT card1, card1 FROM cards
    UNION
    SELECT other, min(changed.ring_id)
    FROM rings AS changed JOIN links USING (card1) JOIN recurring.rings AS known ON known.card1 = other
    WHERE changed.ring_id < known.ring_id
    GROUP BY other)
SELECT card1, ring_id, count(*) OVER ring AS ring_cards, count(*) FILTER (hit) OVER ring AS ring_fraud_cards
FROM rings JOIN cards USING (card1)
WINDOW ring AS (PARTITION BY ring_id)
"""

CARD_FRAUD_DISTANCE = f"""
WITH RECURSIVE {_CARD_GRAPH}, reached(card1, hops, nearest_fraud_card) USING KEY (card1) AS (
    SELECT card1, 0, card1 FROM cards WHERE hit
    UNION
    SELECT other, min(hops) + 1, min(nearest_fraud_card)
    FROM reached JOIN links USING (card1)
    WHERE other NOT IN (SELECT card1 FROM recurring.reached)
    GROUP BY other)
SELECT card1, hops, nearest_fraud_card FROM cards LEFT JOIN reached USING (card1)
"""
