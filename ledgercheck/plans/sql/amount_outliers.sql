-- amount_outliers: reference result in DuckDB SQL over the landed tables.
WITH a AS (SELECT amount FROM transactions WHERE amount IS NOT NULL AND NOT isnan(amount)),
q AS (SELECT CAST(count(*) AS BIGINT) AS n, quantile_cont(amount, 0.25) AS q1, quantile_cont(amount, 0.75) AS q3 FROM a),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
SELECT n, q1, q3, lower_fence, upper_fence,
    CAST((SELECT count(*) FROM a WHERE amount < lower_fence OR amount > upper_fence) AS BIGINT) AS outliers,
    (SELECT count(*) FROM a WHERE amount < lower_fence OR amount > upper_fence) / n AS outlier_share
FROM f
