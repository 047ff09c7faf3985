WITH images AS (
    SELECT *, valid_from AS commit_time, 'insert' AS change_type FROM clean_branches
    UNION ALL
    SELECT *, valid_to, unnest(['update_preimage', 'update_postimage']) FROM clean_branches WHERE NOT is_current
)
SELECT
    branch_code, commit_time, change_type, branch_name, city, state, region, branch_type, valid_from,
    if(change_type = 'update_postimage', valid_to, NULL) AS valid_to
FROM images
