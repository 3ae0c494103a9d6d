-- The least number of reviews an hour that keeps each case within 24 hours, and the queue.
WITH RECURSIVE cases AS (
    SELECT epoch(date_trunc('hour', min(landed_at)))::BIGINT // 3600 AS h
    FROM validated WHERE validation_status = 'REVIEW' GROUP BY source_file, line_no
), arrivals AS (
    SELECT h, count(*) AS n, sum(count(*)) OVER (ORDER BY h) AS upto FROM cases GROUP BY h
), needed AS (
    SELECT max(ceil((j.upto - i.upto + i.n) / (j.h - i.h + 24)))::BIGINT AS c FROM arrivals i JOIN arrivals j ON i.h <= j.h
), queue AS (
    SELECT h, n AS arrived, 0::BIGINT AS handled, n AS waiting, upto AS seen FROM arrivals WHERE h = (SELECT min(h) FROM arrivals)
    UNION ALL
    SELECT q.h + 1, coalesce(a.n, 0), least(q.waiting, c), q.waiting - least(q.waiting, c) + coalesce(a.n, 0), q.seen + coalesce(a.n, 0)
    FROM queue q CROSS JOIN needed LEFT JOIN arrivals a ON a.h = q.h + 1
    WHERE q.waiting > 0 OR q.seen < (SELECT count(*) FROM cases)
)
SELECT to_timestamp(h * 3600) AS hour, arrived, handled, waiting, c AS per_hour FROM queue, needed
