WITH images AS (
    SELECT *, valid_from AS commit_time, 'insert' AS change_type FROM clean_customers
    UNION ALL
    SELECT *, valid_to, unnest(['update_preimage', 'update_postimage']) FROM clean_customers WHERE NOT is_current
)
SELECT
    customer_id, commit_time, change_type, full_name, pan_number, kyc_status, branch_code, email, phone_number,
    valid_from,
    if(change_type = 'update_postimage', valid_to, NULL) AS valid_to
FROM images
