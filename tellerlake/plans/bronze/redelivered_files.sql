WITH lines AS (
    FROM landing_lines
    UNION ALL BY NAME
    FROM later_landing_lines ANTI JOIN landing_lines USING (dataset, file_name)
),
split AS (
    SELECT
        dataset,
        {'arrived_at': max(arrived_at) OVER (PARTITION BY dataset, file_name), 'name': file_name} AS file,
        line_no,
        trim(line_text, ' ') != '' AS has_text,
        list_transform(
            regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
            lambda field: if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
        ) AS fields
    FROM lines
    WHERE dataset IN ('branches', 'customers', 'accounts', 'transactions')
),
headed AS (
    SELECT dataset, file, fields, first(fields) OVER in_file AS header
    FROM split
    WHERE has_text
    WINDOW in_file AS (PARTITION BY dataset, file ORDER BY line_no)
    QUALIFY row_number() OVER in_file > 1
),
named AS (
    SELECT dataset, file, list_sort(list_transform(
        list_filter(list_zip(header, fields, true), lambda pair: pair[2] != ''),
        lambda pair: [lower(trim(pair[1], ' ')), pair[2]]
    )) AS record
    FROM headed
),
contents AS (
    SELECT dataset, file, list(record ORDER BY record) AS content, count(*) FILTER (first_file != file) AS repeats
    FROM (SELECT *, min(file) OVER (PARTITION BY dataset, record) AS first_file FROM named)
    GROUP BY dataset, file
)
SELECT
    dataset,
    file.name AS file_name,
    file.arrived_at,
    len(content) AS record_count,
    repeats AS repeated_records,
    nullif((min(file) OVER (PARTITION BY dataset, content)).name, file.name) AS original_file
FROM contents
QUALIFY repeats > 0
