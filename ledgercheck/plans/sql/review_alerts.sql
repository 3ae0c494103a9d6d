-- review_alerts: reference result in DuckDB SQL over the landed tables.
SELECT account_id, CAST(count(*) AS BIGINT) AS review_tx_24h, min("timestamp") AS first_review,
    max("timestamp") AS last_review, round(sum(v_amount), 2) AS total_amount_usd
FROM validated, (SELECT max("timestamp") AS anchor FROM validated) a
WHERE validation_status = 'REVIEW' AND "timestamp" >= anchor - INTERVAL 24 HOUR
GROUP BY account_id HAVING count(*) > 3
