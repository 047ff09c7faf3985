SELECT
    *,
    ingest_datetime AS valid_from,
    lead(ingest_datetime) OVER (PARTITION BY branch_code ORDER BY ingest_datetime) AS valid_to,
    valid_to IS NULL AS is_current
FROM (
    SELECT *
    FROM stage_branches
    QUALIFY row_number() OVER (
        PARTITION BY branch_code, ingest_datetime
        ORDER BY file_name DESC, branch_name DESC NULLS LAST,
            city DESC NULLS LAST, state DESC NULLS LAST, region DESC NULLS LAST
    ) = 1
)
