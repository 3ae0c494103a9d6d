-- Combinations of attribute values whose fraud rate each of their conditions raises.
WITH rows AS (
    SELECT upper(v_country) AS country, upper(v_cur) AS currency,
        CASE WHEN account_age_days >= 0 THEN account_age_days < 30 END AS new_account,
        CASE WHEN daily_tx_count >= 0 THEN daily_tx_count > 20 END AS frequent,
        hour(v_ts_utc) AS hour, is_flagged
    FROM validated WHERE is_flagged IS NOT NULL
), masks AS (
    SELECT m, (m & 1) > 0 AS a, (m & 2) > 0 AS b, (m & 4) > 0 AS c, (m & 8) > 0 AS d, (m & 16) > 0 AS e FROM range(32) t(m)
), cohorts AS (
    SELECT m, CASE WHEN a THEN country END AS country, CASE WHEN b THEN currency END AS currency,
        CASE WHEN c THEN new_account END AS new_account, CASE WHEN d THEN frequent END AS frequent,
        CASE WHEN e THEN hour END AS hour, count(*) AS n, count(*) FILTER (WHERE is_flagged) AS frauds
    FROM rows, masks
    WHERE (NOT a OR country IS NOT NULL) AND (NOT b OR currency IS NOT NULL) AND (NOT c OR new_account IS NOT NULL)
        AND (NOT d OR frequent IS NOT NULL) AND (NOT e OR hour IS NOT NULL)
    GROUP BY ALL
)
SELECT country, currency, new_account, frequent, hour, n AS transactions, frauds, frauds / n AS fraud_rate,
    (frauds / n) / (SELECT frauds / n FROM cohorts WHERE m = 0) AS lift
FROM cohorts k
WHERE m > 0 AND frauds >= 20 AND NOT EXISTS (
    SELECT 1 FROM cohorts w
    WHERE (w.m & k.m) = w.m AND bit_count(w.m) = bit_count(k.m) - 1
        AND (w.country IS NULL OR w.country = k.country) AND (w.currency IS NULL OR w.currency = k.currency)
        AND (w.new_account IS NULL OR w.new_account = k.new_account) AND (w.frequent IS NULL OR w.frequent = k.frequent)
        AND (w.hour IS NULL OR w.hour = k.hour)
        AND 2 * k.frauds::HUGEINT * w.n < 3 * w.frauds::HUGEINT * k.n)
