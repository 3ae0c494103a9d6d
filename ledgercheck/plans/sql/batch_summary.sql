-- batch_summary: reference result in DuckDB SQL over the landed tables.
SELECT CAST(count(*) AS BIGINT) AS total_rows,
    CAST(count_if(validation_status = 'APPROVED') AS BIGINT) AS approved,
    CAST(count_if(validation_status = 'REVIEW') AS BIGINT) AS review,
    CAST(count_if(validation_status = 'REJECTED') AS BIGINT) AS rejected,
    CAST(count_if(validation_status = 'ERROR') AS BIGINT) AS error,
    CAST(count_if(l1) AS BIGINT) AS rg_001, CAST(count_if(l2) AS BIGINT) AS rg_002,
    CAST(count_if(l3) AS BIGINT) AS rg_003, CAST(count_if(l4) AS BIGINT) AS rg_004,
    CAST(count_if(l5) AS BIGINT) AS rg_005, CAST(count_if(l6) AS BIGINT) AS rg_006,
    CAST(count_if(l7) AS BIGINT) AS rg_007, CAST(count_if(l8) AS BIGINT) AS rg_008
FROM validated
