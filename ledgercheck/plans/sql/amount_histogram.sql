-- amount_histogram: reference result in DuckDB SQL over the landed tables.
WITH a AS (
    SELECT amount FROM transactions WHERE amount IS NOT NULL AND NOT isnan(amount) AND NOT isinf(amount)
), b AS (
    SELECT min(amount) AS lo, max(amount) AS hi, (max(amount) - min(amount)) / 60 AS width FROM a
), k AS (
    SELECT CASE WHEN hi = lo THEN 1 ELSE least(CAST(floor((amount - lo) / width) AS BIGINT) + 1, 60) END AS bin
    FROM a, b
), bins AS (
    SELECT range + 1 AS bin FROM range(60)
)
SELECT CAST(bins.bin AS INTEGER) AS bin, lo + (bins.bin - 1) * width AS lower,
    CASE WHEN bins.bin = 60 THEN hi ELSE lo + bins.bin * width END AS upper,
    CAST(count(k.bin) AS BIGINT) AS "rows"
FROM bins CROSS JOIN b LEFT JOIN k ON k.bin = bins.bin
WHERE b.lo IS NOT NULL
GROUP BY bins.bin, lo, hi, width
