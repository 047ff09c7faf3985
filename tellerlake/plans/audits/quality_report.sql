WITH rule_lists (dataset, names) AS (
    VALUES
        ('transactions', ['txn_id is not null', 'amount is positive', 'account_id is not null', 'status is valid']),
        ('accounts', ['account_id is not null', 'status is valid']),
        (
            'customers',
            ['customer_id is not null', 'branch_code is not null', 'kyc_status is valid', 'PAN format is valid']
        ),
        ('branches', ['branch_code is not null', 'branch_name is not null', 'city is not null', 'state is not null'])
), rules AS (
    SELECT dataset, names[1] AS drop_rule, unnest(names) AS rule_name FROM rule_lists
)
SELECT
    dataset,
    rule_name,
    if(rule_name = drop_rule, 'drop', 'warn') AS rule_action,
    count(*) FILTER (reaches_rules AND passed) AS passed_count,
    count(*) FILTER (reaches_rules AND NOT passed) AS failed_count
FROM rules
LEFT JOIN source_rule_results USING (dataset, rule_name)
GROUP BY ALL
