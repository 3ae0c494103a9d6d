-- rule_frequency: reference result in DuckDB SQL over the landed tables.
SELECT source_file, line_no, transaction_id, h3 AS fires, CASE WHEN h3 THEN 'daily_tx_count' END AS field FROM validated
