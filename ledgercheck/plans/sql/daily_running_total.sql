-- daily_running_total: reference result in DuckDB SQL over the landed tables.
SELECT source_file, line_no, transaction_id, account_id, CAST(v_ts_utc AS DATE) AS day,
    day_total AS daily_accumulated_usd FROM validated
