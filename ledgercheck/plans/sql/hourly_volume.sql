-- hourly_volume: reference result in DuckDB SQL over the landed tables.
SELECT CAST(hour(timezone('UTC', "timestamp")) AS INTEGER) AS "hour", CAST(count(*) AS BIGINT) AS tx_count
FROM transactions WHERE "timestamp" IS NOT NULL GROUP BY ALL
