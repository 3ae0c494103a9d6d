-- verdict_status: reference result in DuckDB SQL over the landed tables.
SELECT source_file, line_no, transaction_id, validation_status FROM validated
