-- top_risk_accounts: reference result in DuckDB SQL over the landed tables.
WITH p AS (
    SELECT account_id, CAST(count(transaction_id) AS BIGINT) AS n_tx, coalesce(sum(v_amount), 0.0) AS total_amount,
        CASE WHEN count(transaction_id) > 0 THEN count_if(validation_status = 'REJECTED') / count(transaction_id) END AS rejection_rate,
        CAST(count_if(validation_status = 'REJECTED') AS BIGINT) AS rejected,
        CAST(count_if(coalesce(is_flagged, false)) AS BIGINT) AS flagged_frauds
    FROM validated WHERE account_id IS NOT NULL GROUP BY account_id
)
SELECT CAST(row_number() OVER (ORDER BY rejection_rate DESC NULLS LAST, total_amount DESC NULLS LAST, account_id) AS INTEGER) AS rank,
    account_id, n_tx, total_amount, rejection_rate, rejected, flagged_frauds
FROM p ORDER BY rank LIMIT 10
