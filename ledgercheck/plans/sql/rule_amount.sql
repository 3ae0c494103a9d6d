-- rule_amount: reference result in DuckDB SQL over the landed tables.
SELECT source_file, line_no, transaction_id, h1 AS fires, CASE WHEN h1 THEN 'amount' END AS field FROM validated
