-- rule_correlation: reference result in DuckDB SQL over the landed tables.
WITH rules AS (SELECT * FROM (VALUES ('RG-001'), ('RG-002'), ('RG-003'), ('RG-004'), ('RG-005'),
    ('RG-006'), ('RG-007'), ('RG-008')) r(rule_id)),
c AS (
    SELECT a.rule_id AS rule_a, b.rule_id AS rule_b,
        CAST(count(*) AS DOUBLE) AS n,
        CAST(count_if(list_contains(violated_list, a.rule_id)) AS DOUBLE) AS na,
        CAST(count_if(list_contains(violated_list, b.rule_id)) AS DOUBLE) AS nb,
        CAST(count_if(list_contains(violated_list, a.rule_id) AND list_contains(violated_list, b.rule_id)) AS DOUBLE) AS nab
    FROM validated CROSS JOIN rules a CROSS JOIN rules b
    GROUP BY ALL
)
SELECT rule_a, rule_b,
    CASE WHEN na * (n - na) * nb * (n - nb) <> 0
         THEN (n * nab - na * nb) / sqrt(na * (n - na) * nb * (n - nb)) END AS phi
FROM c WHERE na > 0 AND nb > 0
