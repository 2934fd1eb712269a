-- The risk team's digest: where the losses of each month come from. Runs against a warehouse with published views.

CREATE OR REPLACE VIEW losses_by_product AS
SELECT transaction_month, productcd, count(*) AS frauds, sum(transactionamt) AS lost
FROM fact_transactions
WHERE isfraud = 1
GROUP BY ALL;

CREATE TABLE IF NOT EXISTS loss_shares (
    transaction_month DATE, productcd STRING, frauds BIGINT, lost DECIMAL(22, 2), share_pct DOUBLE
) USING parquet;

INSERT OVERWRITE loss_shares
SELECT transaction_month, productcd, frauds, lost, round(try_divide(100 * lost, total_fraud_amt), 2)
FROM losses_by_product JOIN vw_fraud_summary USING (transaction_month);

-- Products behind a quarter or more of a month's losses.
SELECT * FROM loss_shares WHERE share_pct >= 25;

-- Card segments whose fraud rate is above that of the worst month.
SELECT * FROM vw_fraud_by_card WHERE fraud_rate_pct > (SELECT max(fraud_rate_pct) FROM vw_fraud_summary);
