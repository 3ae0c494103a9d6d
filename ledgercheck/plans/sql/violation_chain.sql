-- violation_chain: reference result in DuckDB SQL over the landed tables.
SELECT source_file, line_no, transaction_id, violated_list AS violated_rules, rules_evaluated FROM validated
