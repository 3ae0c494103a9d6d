-- daily_limit_breaches: reference result in DuckDB SQL over the landed tables.
WITH b AS (
    SELECT *, CAST(v_ts_utc AS DATE) AS d FROM validated WHERE v_ts_utc IS NOT NULL
), f AS (
    SELECT account_id, d, "timestamp", source_file, line_no, transaction_id,
        row_number() OVER (PARTITION BY account_id, d ORDER BY "timestamp", landed_at, source_file, line_no) AS rn
    FROM b WHERE day_total > 50000
), g AS (
    SELECT account_id, d, CAST(count_if(day_total > 50000) AS BIGINT) AS breach_rows, max(day_total) AS day_total_usd
    FROM b GROUP BY ALL HAVING max(day_total) > 50000
)
SELECT g.account_id, g.d AS day, f."timestamp" AS first_breach_at,
    f.source_file || ':' || CAST(f.line_no AS VARCHAR) AS first_breach_line, f.transaction_id AS first_breach_tx,
    g.breach_rows, g.day_total_usd
FROM g JOIN f ON g.account_id IS NOT DISTINCT FROM f.account_id AND g.d = f.d AND f.rn = 1
