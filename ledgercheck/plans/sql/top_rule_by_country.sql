-- top_rule_by_country: reference result in DuckDB SQL over the landed tables.
WITH per_rule AS (
    SELECT country_code, rule AS most_frequent_rule, CAST(count(*) AS BIGINT) AS violations
    FROM (SELECT country_code, unnest(violated_list) AS rule FROM validated
          WHERE country_code IS NOT NULL AND country_code <> '' AND len(violated_list) > 0)
    GROUP BY ALL
)
SELECT country_code, most_frequent_rule, violations
FROM (SELECT *, rank() OVER (PARTITION BY country_code ORDER BY violations DESC) AS rk FROM per_rule)
WHERE rk = 1
