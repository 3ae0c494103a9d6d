-- amount_box_by_type: reference result in DuckDB SQL over the landed tables.
WITH a AS (SELECT transaction_type, amount FROM transactions
    WHERE transaction_type IS NOT NULL AND amount IS NOT NULL AND NOT isnan(amount)),
q AS (SELECT transaction_type, CAST(count(*) AS BIGINT) AS n, quantile_cont(amount, 0.25) AS q1,
        quantile_cont(amount, 0.5) AS median, quantile_cont(amount, 0.75) AS q3
      FROM a GROUP BY transaction_type)
SELECT q.transaction_type, n, q1, median, q3,
    min(amount) FILTER (WHERE amount >= q1 - 1.5 * (q3 - q1) AND amount <= q3 + 1.5 * (q3 - q1)) AS whisker_low,
    max(amount) FILTER (WHERE amount >= q1 - 1.5 * (q3 - q1) AND amount <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
    CAST(count_if(amount < q1 - 1.5 * (q3 - q1) OR amount > q3 + 1.5 * (q3 - q1)) AS BIGINT) AS outliers
FROM q JOIN a USING (transaction_type)
GROUP BY q.transaction_type, n, q1, median, q3
