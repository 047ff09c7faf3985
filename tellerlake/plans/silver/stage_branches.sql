SELECT
    * EXCLUDE (file_name, ingest_datetime),
    CASE
        WHEN branch_name LIKE '%Main%' THEN 'Main'
        WHEN branch_name LIKE '%Central%' THEN 'Central'
        WHEN branch_name LIKE '%Corporate%' THEN 'Corporate'
        WHEN regexp_matches(branch_name, 'Tech Park|Hitech') THEN 'Technology'
        WHEN regexp_matches(branch_name, 'Diamond|Marine') THEN 'Specialized'
        ELSE 'Other'
    END AS branch_type,
    file_name,
    ingest_datetime
FROM (
    SELECT
        trim(branch_code, ' ') AS branch_code,
        array_to_string([upper(w[1]) || w[2:] FOR w IN split(lower(trim(branch_name, ' ')), ' ')], ' ') AS branch_name,
        array_to_string([upper(w[1]) || w[2:] FOR w IN split(lower(trim(city, ' ')), ' ')], ' ') AS city,
        array_to_string([upper(w[1]) || w[2:] FOR w IN split(lower(trim(state, ' ')), ' ')], ' ') AS state,
        array_to_string([upper(w[1]) || w[2:] FOR w IN split(lower(trim(region, ' ')), ' ')], ' ') AS region,
        file_name,
        ingest_datetime
    FROM raw_branches
    WHERE branch_code IS NOT NULL
)
