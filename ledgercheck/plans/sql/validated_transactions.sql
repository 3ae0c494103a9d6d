-- Landed transactions with day totals, rule hits and verdicts under the
-- default rules, in DuckDB SQL. Reads the view `transactions`.
WITH base AS (
    SELECT t.*,
        nullif(regexp_replace(transaction_id, '^[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS v_id,
        nullif(regexp_replace(account_id, '^[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS v_acct,
        CASE WHEN isnan(amount) THEN NULL ELSE amount END AS v_amount,
        nullif(regexp_replace(currency, '^[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS v_cur,
        nullif(regexp_replace(transaction_type, '^[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS v_type,
        nullif(regexp_replace(country_code, '^[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS v_country,
        CASE WHEN isnan(balance_before) THEN NULL ELSE balance_before END AS v_bal,
        timezone('UTC', "timestamp") AS v_ts_utc
    FROM transactions t
), tot AS (
    SELECT *,
        CASE WHEN v_amount > 0 THEN v_amount ELSE 0.0 END AS v_own,
        CASE WHEN v_ts_utc IS NULL THEN (CASE WHEN v_amount > 0 THEN v_amount ELSE 0.0 END)
             ELSE sum(CASE WHEN v_amount > 0 THEN v_amount ELSE 0.0 END) OVER (
                 PARTITION BY account_id, CAST(v_ts_utc AS DATE)
                 ORDER BY "timestamp", landed_at, source_file, line_no
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
        END AS day_total
    FROM base
), hits AS (
    SELECT *,
        coalesce(v_amount IS NULL OR v_amount <= 0, false) AS h1,
        coalesce(day_total > 50000, false) AS h2,
        coalesce(account_age_days < 30 AND daily_tx_count > 20, false) AS h3,
        coalesce(v_cur IS NULL OR upper(v_cur) NOT IN ('USD', 'DOP', 'EUR', 'CAD', 'GBP'), false) AS h4,
        coalesce(upper(v_country) IN ('IR', 'KP', 'SY', 'CU', 'VE', 'MM', 'AF', 'YE'), false) AS h5,
        coalesce(upper(v_type) IN ('WITHDRAWAL', 'TRANSFER') AND v_amount > 0 AND (v_bal IS NULL OR v_amount > v_bal), false) AS h6,
        coalesce(hour(v_ts_utc) >= 2 AND hour(v_ts_utc) < 5 AND v_amount > 5000, false) AS h7,
        list_filter([
            CASE WHEN v_id IS NULL THEN 'transaction_id' END,
            CASE WHEN v_acct IS NULL THEN 'account_id' END,
            CASE WHEN v_amount IS NULL THEN 'amount' END,
            CASE WHEN v_cur IS NULL THEN 'currency' END,
            CASE WHEN v_type IS NULL THEN 'transaction_type' END,
            CASE WHEN "timestamp" IS NULL THEN 'timestamp' END,
            CASE WHEN account_age_days IS NULL THEN 'account_age_days' END,
            CASE WHEN daily_tx_count IS NULL THEN 'daily_tx_count' END,
            CASE WHEN v_bal IS NULL THEN 'balance_before' END], lambda x: x IS NOT NULL) AS missing_fields,
        list_filter([
            CASE WHEN v_type IS NOT NULL AND upper(v_type) NOT IN ('TRANSFER', 'PAYMENT', 'WITHDRAWAL', 'DEPOSIT') THEN 'transaction_type' END,
            CASE WHEN account_age_days < 0 THEN 'account_age_days' END,
            CASE WHEN daily_tx_count < 0 THEN 'daily_tx_count' END], lambda x: x IS NOT NULL) AS invalid_fields
    FROM tot
), hits8 AS (
    SELECT *, (len(missing_fields) + len(invalid_fields)) > 0 AS h8 FROM hits
), listed AS (
    SELECT *,
        h1 AS l1,
        h2 AND NOT h1 AS l2,
        h3 AND NOT h1 AS l3,
        h4 AND NOT h1 AS l4,
        h5 AND NOT (h1 OR h4) AS l5,
        h6 AND NOT (h1 OR h4) AS l6,
        h7 AND NOT (h1 OR h4 OR h6) AS l7,
        h8 AND NOT (h1 OR h4 OR h6) AS l8
    FROM hits8
)
SELECT *,
    CASE WHEN l1 OR l2 OR l3 OR l4 OR l6 OR l8 THEN 'REJECTED'
         WHEN l5 OR l7 THEN 'REVIEW' ELSE 'APPROVED' END AS validation_status,
    concat_ws('|',
        CASE WHEN l1 THEN 'RG-001' END, CASE WHEN l2 THEN 'RG-002' END, CASE WHEN l3 THEN 'RG-003' END,
        CASE WHEN l4 THEN 'RG-004' END, CASE WHEN l5 THEN 'RG-005' END, CASE WHEN l6 THEN 'RG-006' END,
        CASE WHEN l7 THEN 'RG-007' END, CASE WHEN l8 THEN 'RG-008' END) AS violated_rules,
    list_filter([
        CASE WHEN l1 THEN 'RG-001' END, CASE WHEN l2 THEN 'RG-002' END, CASE WHEN l3 THEN 'RG-003' END,
        CASE WHEN l4 THEN 'RG-004' END, CASE WHEN l5 THEN 'RG-005' END, CASE WHEN l6 THEN 'RG-006' END,
        CASE WHEN l7 THEN 'RG-007' END, CASE WHEN l8 THEN 'RG-008' END], lambda x: x IS NOT NULL) AS violated_list,
    CAST(l1::INT + l2::INT + l3::INT + l4::INT + l5::INT + l6::INT + l7::INT + l8::INT AS INTEGER) AS violation_count,
    CAST(CASE WHEN h1 THEN 1 WHEN h4 THEN 4 WHEN h6 THEN 6 ELSE 8 END AS INTEGER) AS rules_evaluated
FROM listed
