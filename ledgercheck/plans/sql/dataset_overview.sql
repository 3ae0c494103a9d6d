-- dataset_overview: reference result in DuckDB SQL over the landed tables.
SELECT CAST(count(*) AS BIGINT) AS "rows", min("timestamp") AS first_ts, max("timestamp") AS last_ts,
    CAST(count(DISTINCT account_id) AS BIGINT) AS distinct_accounts FROM transactions
