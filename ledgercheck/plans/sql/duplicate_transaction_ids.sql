-- duplicate_transaction_ids: reference result in DuckDB SQL over the landed tables.
WITH k AS (
    SELECT *, nullif(regexp_replace(transaction_id, '^[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS k
    FROM transactions
)
SELECT k AS transaction_id, CAST(count(*) AS BIGINT) AS records,
    CAST(count(DISTINCT (transaction_id, account_id, amount, currency, transaction_type, "timestamp", country_code,
        merchant_category, account_age_days, daily_tx_count, is_flagged, balance_before, memo)) AS BIGINT) AS distinct_versions,
    count(DISTINCT coalesce(CAST(amount AS VARCHAR), 'null')) > 1 AS amounts_differ,
    min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM k WHERE k IS NOT NULL GROUP BY k HAVING count(*) > 1
