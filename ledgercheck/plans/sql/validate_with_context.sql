-- validate_with_context: reference result in DuckDB SQL over the landed tables.
WITH c AS (
    SELECT *, coalesce(v_amount > 50000, false) AND NOT h1 AS l2c FROM validated
)
SELECT source_file, line_no, transaction_id,
    CASE WHEN l1 OR l2c OR l3 OR l4 OR l6 OR l8 THEN 'REJECTED' WHEN l5 OR l7 THEN 'REVIEW' ELSE 'APPROVED' END
        AS validation_status,
    concat_ws('|',
        CASE WHEN l1 THEN 'RG-001' END, CASE WHEN l2c THEN 'RG-002' END, CASE WHEN l3 THEN 'RG-003' END,
        CASE WHEN l4 THEN 'RG-004' END, CASE WHEN l5 THEN 'RG-005' END, CASE WHEN l6 THEN 'RG-006' END,
        CASE WHEN l7 THEN 'RG-007' END, CASE WHEN l8 THEN 'RG-008' END) AS violated_rules,
    CAST(l1::INT + l2c::INT + l3::INT + l4::INT + l5::INT + l6::INT + l7::INT + l8::INT AS INTEGER) AS violation_count,
    rules_evaluated
FROM c
