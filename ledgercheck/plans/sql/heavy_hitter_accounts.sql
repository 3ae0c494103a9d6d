-- heavy_hitter_accounts: reference result in DuckDB SQL over the landed tables.
WITH c AS (SELECT account_id, CAST(count(*) AS BIGINT) AS est_rows FROM transactions GROUP BY account_id),
t AS (SELECT count(*) AS total FROM transactions)
SELECT account_id, est_rows, est_rows / total AS share FROM c, t
WHERE est_rows > 0.01 * total ORDER BY est_rows DESC, account_id NULLS LAST LIMIT 20
