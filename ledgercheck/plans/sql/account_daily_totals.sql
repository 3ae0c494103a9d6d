-- account_daily_totals: reference result in DuckDB SQL over the landed tables.
SELECT account_id, CAST(v_ts_utc AS DATE) AS day, CAST(count(*) AS BIGINT) AS tx_count,
    sum(v_own) AS day_total_usd,
    CAST(count_if(validation_status = 'REJECTED') AS BIGINT) AS rejected_tx,
    CAST(count_if(validation_status = 'REVIEW') AS BIGINT) AS review_tx
FROM validated WHERE v_ts_utc IS NOT NULL GROUP BY ALL
