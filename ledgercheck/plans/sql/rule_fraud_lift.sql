-- rule_fraud_lift: reference result in DuckDB SQL over the landed tables.
WITH l AS (SELECT * FROM validated WHERE is_flagged IS NOT NULL),
b AS (SELECT count_if(is_flagged) / count(*) AS base FROM l),
r AS (
    SELECT rule AS rule_id, CAST(count(*) AS BIGINT) AS hits, count_if(is_flagged) / count(*) AS fraud_rate
    FROM (SELECT unnest(violated_list) AS rule, is_flagged FROM l) GROUP BY rule
)
SELECT rule_id, hits, fraud_rate, CASE WHEN base <> 0 THEN fraud_rate / base END AS lift FROM r, b
