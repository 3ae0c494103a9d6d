-- status_distribution: reference result in DuckDB SQL over the landed tables.
SELECT validation_status, CAST(count(*) AS BIGINT) AS tx_count,
    count(*) / sum(count(*)) OVER () AS share
FROM validated GROUP BY validation_status
