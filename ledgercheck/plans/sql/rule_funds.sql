-- rule_funds: reference result in DuckDB SQL over the landed tables.
SELECT source_file, line_no, transaction_id, h6 AS fires,
    CASE WHEN h6 AND v_bal IS NULL THEN 'balance_before' WHEN h6 THEN 'amount' END AS field FROM validated
