-- rejection_rate_long: reference result in DuckDB SQL over the landed tables.
SELECT transaction_type, coalesce(merchant_category, '(sin categoria)') AS merchant_category,
    CAST(count(*) AS BIGINT) AS total_tx,
    round(100.0 * count_if(validation_status = 'REJECTED') / count(*), 1) AS rejection_rate_pct
FROM validated GROUP BY ALL
