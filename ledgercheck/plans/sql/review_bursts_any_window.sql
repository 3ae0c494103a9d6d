-- review_bursts_any_window: reference result in DuckDB SQL over the landed tables.
WITH r AS (
    SELECT account_id, "timestamp" AS ts FROM validated
    WHERE validation_status = 'REVIEW' AND "timestamp" IS NOT NULL
), n AS (
    SELECT account_id, ts, count(*) OVER (PARTITION BY account_id ORDER BY ts
        RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND CURRENT ROW) AS n
    FROM r
), m AS (
    SELECT *, max(n) OVER (PARTITION BY account_id) AS mx FROM n
)
SELECT account_id, CAST(mx AS BIGINT) AS max_reviews_24h, min(ts) FILTER (WHERE n = mx) AS window_end,
    CAST(count(*) AS BIGINT) AS review_tx
FROM m GROUP BY account_id, mx HAVING mx > 3
