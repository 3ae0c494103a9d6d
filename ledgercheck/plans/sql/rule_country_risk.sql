-- rule_country_risk: reference result in DuckDB SQL over the landed tables.
SELECT source_file, line_no, transaction_id, h5 AS fires, CASE WHEN h5 THEN 'country_code' END AS field FROM validated
