-- top_rejected_accounts: reference result in DuckDB SQL over the landed tables.
SELECT account_id, CAST(count(*) AS BIGINT) AS rejected_tx,
    round(sum(v_amount), 2) AS total_rejected_usd, round(avg(v_amount), 2) AS avg_rejected_usd
FROM validated, (SELECT max("timestamp") AS anchor FROM validated) a
WHERE validation_status = 'REJECTED' AND "timestamp" >= anchor - INTERVAL 7 DAY
GROUP BY account_id
ORDER BY total_rejected_usd DESC NULLS LAST, account_id ASC NULLS LAST
LIMIT 10
