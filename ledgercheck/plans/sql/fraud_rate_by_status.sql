-- fraud_rate_by_status: reference result in DuckDB SQL over the landed tables.
SELECT coalesce(validation_status, 'ALL') AS validation_status, CAST(count(*) AS BIGINT) AS labelled,
    round(100.0 * count_if(is_flagged) / count(*), 2) AS fraud_pct
FROM validated WHERE is_flagged IS NOT NULL GROUP BY ROLLUP (validation_status)
