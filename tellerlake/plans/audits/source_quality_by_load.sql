SELECT
    dataset, ingest_datetime, rule_name,
    count(*) FILTER (passed) AS passed_count,
    count(*) FILTER (NOT passed) AS failed_count,
    avg((NOT passed)::INT) AS failure_rate
FROM source_rule_results
GROUP BY ALL
