-- rule_unusual_hour: reference result in DuckDB SQL over the landed tables.
SELECT source_file, line_no, transaction_id, h7 AS fires, CASE WHEN h7 THEN 'timestamp' END AS field FROM validated
