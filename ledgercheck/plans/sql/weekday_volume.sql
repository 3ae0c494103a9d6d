-- weekday_volume: reference result in DuckDB SQL over the landed tables.
SELECT CAST(isodow(d) AS INTEGER) AS weekday_no, dayname(d) AS weekday, CAST(count(*) AS BIGINT) AS tx_count,
    CAST(count(DISTINCT d) AS BIGINT) AS dates_present, count(*) / count(DISTINCT d) AS avg_per_day
FROM (SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS d FROM transactions WHERE "timestamp" IS NOT NULL)
GROUP BY ALL
