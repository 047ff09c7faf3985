SELECT * EXCLUDE (replaced_at)
FROM account_states
WHERE replaced_at IS NULL
