-- rule_daily_limit: reference result in DuckDB SQL over the landed tables.
SELECT source_file, line_no, transaction_id, day_total AS daily_accumulated_usd, h2 AS fires,
    CASE WHEN h2 THEN 'amount' END AS field FROM validated
