-- column_quality: reference result in DuckDB SQL over the landed tables.
SELECT 'transaction_id' AS column_name, 'string' AS data_type, CAST(count(*) - count("transaction_id") AS BIGINT) AS null_count,
    round(100.0 * (count(*) - count("transaction_id")) / count(*), 2) AS null_pct, CAST(count(DISTINCT "transaction_id") AS BIGINT) AS distinct_values
FROM transactions
UNION ALL
SELECT 'account_id' AS column_name, 'string' AS data_type, CAST(count(*) - count("account_id") AS BIGINT) AS null_count,
    round(100.0 * (count(*) - count("account_id")) / count(*), 2) AS null_pct, CAST(count(DISTINCT "account_id") AS BIGINT) AS distinct_values
FROM transactions
UNION ALL
SELECT 'amount' AS column_name, 'double' AS data_type, CAST(count(*) - count(CASE WHEN isnan("amount") THEN NULL ELSE "amount" END) AS BIGINT) AS null_count,
    round(100.0 * (count(*) - count(CASE WHEN isnan("amount") THEN NULL ELSE "amount" END)) / count(*), 2) AS null_pct, CAST(count(DISTINCT CASE WHEN isnan("amount") THEN NULL ELSE "amount" END) AS BIGINT) AS distinct_values
FROM transactions
UNION ALL
SELECT 'currency' AS column_name, 'string' AS data_type, CAST(count(*) - count("currency") AS BIGINT) AS null_count,
    round(100.0 * (count(*) - count("currency")) / count(*), 2) AS null_pct, CAST(count(DISTINCT "currency") AS BIGINT) AS distinct_values
FROM transactions
UNION ALL
SELECT 'transaction_type' AS column_name, 'string' AS data_type, CAST(count(*) - count("transaction_type") AS BIGINT) AS null_count,
    round(100.0 * (count(*) - count("transaction_type")) / count(*), 2) AS null_pct, CAST(count(DISTINCT "transaction_type") AS BIGINT) AS distinct_values
FROM transactions
UNION ALL
SELECT 'timestamp' AS column_name, 'timestamp' AS data_type, CAST(count(*) - count("timestamp") AS BIGINT) AS null_count,
    round(100.0 * (count(*) - count("timestamp")) / count(*), 2) AS null_pct, CAST(count(DISTINCT "timestamp") AS BIGINT) AS distinct_values
FROM transactions
UNION ALL
SELECT 'country_code' AS column_name, 'string' AS data_type, CAST(count(*) - count("country_code") AS BIGINT) AS null_count,
    round(100.0 * (count(*) - count("country_code")) / count(*), 2) AS null_pct, CAST(count(DISTINCT "country_code") AS BIGINT) AS distinct_values
FROM transactions
UNION ALL
SELECT 'merchant_category' AS column_name, 'string' AS data_type, CAST(count(*) - count("merchant_category") AS BIGINT) AS null_count,
    round(100.0 * (count(*) - count("merchant_category")) / count(*), 2) AS null_pct, CAST(count(DISTINCT "merchant_category") AS BIGINT) AS distinct_values
FROM transactions
UNION ALL
SELECT 'account_age_days' AS column_name, 'bigint' AS data_type, CAST(count(*) - count("account_age_days") AS BIGINT) AS null_count,
    round(100.0 * (count(*) - count("account_age_days")) / count(*), 2) AS null_pct, CAST(count(DISTINCT "account_age_days") AS BIGINT) AS distinct_values
FROM transactions
UNION ALL
SELECT 'daily_tx_count' AS column_name, 'bigint' AS data_type, CAST(count(*) - count("daily_tx_count") AS BIGINT) AS null_count,
    round(100.0 * (count(*) - count("daily_tx_count")) / count(*), 2) AS null_pct, CAST(count(DISTINCT "daily_tx_count") AS BIGINT) AS distinct_values
FROM transactions
UNION ALL
SELECT 'is_flagged' AS column_name, 'boolean' AS data_type, CAST(count(*) - count("is_flagged") AS BIGINT) AS null_count,
    round(100.0 * (count(*) - count("is_flagged")) / count(*), 2) AS null_pct, CAST(count(DISTINCT "is_flagged") AS BIGINT) AS distinct_values
FROM transactions
UNION ALL
SELECT 'balance_before' AS column_name, 'double' AS data_type, CAST(count(*) - count(CASE WHEN isnan("balance_before") THEN NULL ELSE "balance_before" END) AS BIGINT) AS null_count,
    round(100.0 * (count(*) - count(CASE WHEN isnan("balance_before") THEN NULL ELSE "balance_before" END)) / count(*), 2) AS null_pct, CAST(count(DISTINCT CASE WHEN isnan("balance_before") THEN NULL ELSE "balance_before" END) AS BIGINT) AS distinct_values
FROM transactions
UNION ALL
SELECT 'memo' AS column_name, 'string' AS data_type, CAST(count(*) - count("memo") AS BIGINT) AS null_count,
    round(100.0 * (count(*) - count("memo")) / count(*), 2) AS null_pct, CAST(count(DISTINCT "memo") AS BIGINT) AS distinct_values
FROM transactions
UNION ALL
SELECT 'source_file' AS column_name, 'string' AS data_type, CAST(count(*) - count("source_file") AS BIGINT) AS null_count,
    round(100.0 * (count(*) - count("source_file")) / count(*), 2) AS null_pct, CAST(count(DISTINCT "source_file") AS BIGINT) AS distinct_values
FROM transactions
UNION ALL
SELECT 'line_no' AS column_name, 'bigint' AS data_type, CAST(count(*) - count("line_no") AS BIGINT) AS null_count,
    round(100.0 * (count(*) - count("line_no")) / count(*), 2) AS null_pct, CAST(count(DISTINCT "line_no") AS BIGINT) AS distinct_values
FROM transactions
UNION ALL
SELECT 'landed_at' AS column_name, 'timestamp' AS data_type, CAST(count(*) - count("landed_at") AS BIGINT) AS null_count,
    round(100.0 * (count(*) - count("landed_at")) / count(*), 2) AS null_pct, CAST(count(DISTINCT "landed_at") AS BIGINT) AS distinct_values
FROM transactions
