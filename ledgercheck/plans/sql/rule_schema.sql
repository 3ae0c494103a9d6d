-- rule_schema: reference result in DuckDB SQL over the landed tables.
SELECT source_file, line_no, transaction_id, h8 AS fires,
    coalesce(missing_fields[1], invalid_fields[1]) AS field, missing_fields, invalid_fields FROM validated
