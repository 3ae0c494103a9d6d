-- schema_problem_counts: reference result in DuckDB SQL over the landed tables.
SELECT f.field,
    CAST(count_if(list_contains(missing_fields, f.field)) AS BIGINT) AS missing_rows,
    CAST(count_if(list_contains(invalid_fields, f.field)) AS BIGINT) AS invalid_rows
FROM validated CROSS JOIN (VALUES ('transaction_id'), ('account_id'), ('amount'), ('currency'), ('transaction_type'),
    ('timestamp'), ('account_age_days'), ('daily_tx_count'), ('balance_before')) f(field)
GROUP BY f.field
