SELECT * FROM clean_branches WHERE is_current
