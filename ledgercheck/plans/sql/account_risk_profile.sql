-- account_risk_profile: reference result in DuckDB SQL over the landed tables.
SELECT account_id, CAST(count(transaction_id) AS BIGINT) AS n_tx, coalesce(sum(v_amount), 0.0) AS total_amount,
    avg(v_amount) AS mean_amount,
    CAST(count_if(validation_status = 'REJECTED') AS BIGINT) AS rejected,
    CAST(count_if(validation_status = 'REVIEW') AS BIGINT) AS in_review,
    CAST(count_if(coalesce(is_flagged, false)) AS BIGINT) AS flagged_frauds,
    max(account_age_days) AS max_age,
    CASE WHEN count(transaction_id) > 0 THEN count_if(validation_status = 'REJECTED') / count(transaction_id) END AS rejection_rate
FROM validated WHERE account_id IS NOT NULL GROUP BY account_id
