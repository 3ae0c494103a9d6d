-- detection_metrics: reference result in DuckDB SQL over the landed tables.
WITH c AS (
    SELECT d.definition,
        CAST(count_if(is_flagged AND p) AS BIGINT) AS tp, CAST(count_if(NOT is_flagged AND p) AS BIGINT) AS fp,
        CAST(count_if(is_flagged AND NOT p) AS BIGINT) AS fn, CAST(count_if(NOT is_flagged AND NOT p) AS BIGINT) AS tn
    FROM (SELECT is_flagged, validation_status FROM validated WHERE is_flagged IS NOT NULL) v
    CROSS JOIN (VALUES ('strict'), ('loose')) d(definition),
    LATERAL (SELECT CASE WHEN d.definition = 'strict' THEN validation_status = 'REJECTED'
                         ELSE validation_status IN ('REJECTED', 'REVIEW') END AS p) x
    GROUP BY d.definition
), s AS (
    SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS "precision",
        CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall FROM c
)
SELECT *, CASE WHEN "precision" + recall > 0 THEN 2 * "precision" * recall / ("precision" + recall) ELSE 0.0 END AS f1 FROM s
