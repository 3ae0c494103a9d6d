-- amount_distribution: reference result in DuckDB SQL over the landed tables.
SELECT CAST(count(*) AS BIGINT) AS n, avg(amount) AS mean,
    quantile_cont(amount, 0.5) AS p50, quantile_cont(amount, 0.9) AS p90, quantile_cont(amount, 0.99) AS p99,
    max(amount) AS "max"
FROM transactions WHERE amount IS NOT NULL AND NOT isnan(amount)
