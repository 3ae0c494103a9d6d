-- rule_cooccurrence: reference result in DuckDB SQL over the landed tables.
WITH rules AS (SELECT * FROM (VALUES ('RG-001'), ('RG-002'), ('RG-003'), ('RG-004'), ('RG-005'),
    ('RG-006'), ('RG-007'), ('RG-008')) r(rule_id)),
c AS (
    SELECT a.rule_id AS rule_a, b.rule_id AS rule_b,
        CAST(count_if(list_contains(violated_list, a.rule_id) AND list_contains(violated_list, b.rule_id)) AS BIGINT) AS both_rows,
        CAST(count_if(list_contains(violated_list, a.rule_id)) AS BIGINT) AS hits_a
    FROM validated CROSS JOIN rules a CROSS JOIN rules b
    WHERE a.rule_id <> b.rule_id
    GROUP BY ALL
)
SELECT rule_a, rule_b, both_rows, hits_a, CASE WHEN hits_a > 0 THEN both_rows / hits_a END AS share_of_a FROM c
