-- rule_currency: reference result in DuckDB SQL over the landed tables.
SELECT source_file, line_no, transaction_id, h4 AS fires, CASE WHEN h4 THEN 'currency' END AS field FROM validated
