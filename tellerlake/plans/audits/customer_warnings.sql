WITH results AS (
    SELECT
        customer_id, branch_code, valid_from, is_current,
        unnest(['branch_code is not null', 'kyc_status is valid', 'PAN format is valid']) AS rule_name,
        unnest([branch_code IS NOT NULL, kyc_status IN ('VERIFIED', 'PENDING', 'REJECTED'), is_pan_valid = 1]) AS passed
    FROM clean_customers
),
since_last_pass AS (
    SELECT *
    FROM results
    QUALIFY valid_from
        > coalesce(max(valid_from) FILTER (passed) OVER (PARTITION BY customer_id, rule_name), '-infinity')
)
SELECT
    customer_id,
    rule_name,
    max(branch_code) FILTER (is_current) AS branch_code,
    min(valid_from) AS failing_since,
    count(*) AS failing_versions
FROM since_last_pass
GROUP BY ALL
