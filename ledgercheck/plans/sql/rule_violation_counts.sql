-- rule_violation_counts: reference result in DuckDB SQL over the landed tables.
SELECT r.rule_id, r.severity, CAST(count_if(list_contains(violated_list, r.rule_id)) AS BIGINT) AS violations
FROM validated CROSS JOIN (VALUES ('RG-001', 'CRITICA'), ('RG-002', 'ALTA'), ('RG-003', 'ALTA'), ('RG-004', 'CRITICA'),
    ('RG-005', 'MEDIA'), ('RG-006', 'CRITICA'), ('RG-007', 'BAJA'), ('RG-008', 'CRITICA')) r(rule_id, severity)
GROUP BY r.rule_id, r.severity
