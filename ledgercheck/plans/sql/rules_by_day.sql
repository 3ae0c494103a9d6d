-- rules_by_day: reference result in DuckDB SQL over the landed tables.
SELECT d AS day, r.rule_id, CAST(count_if(list_contains(violated_list, r.rule_id)) AS BIGINT) AS violations
FROM (SELECT CAST(v_ts_utc AS DATE) AS d, violated_list FROM validated WHERE v_ts_utc IS NOT NULL) v
CROSS JOIN (VALUES ('RG-001'), ('RG-002'), ('RG-003'), ('RG-004'), ('RG-005'), ('RG-006'), ('RG-007'), ('RG-008')) r(rule_id)
GROUP BY ALL
