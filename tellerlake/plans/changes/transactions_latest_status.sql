SELECT
    v.* EXCLUDE (delivery_no),
    kept.status AS first_status,
    kept.amount AS first_amount,
    v.status != kept.status OR v.amount != kept.amount AS was_corrected
FROM valid_transactions AS v
JOIN clean_transactions AS kept ON kept.txn_id = v.txn_id
QUALIFY row_number() OVER (PARTITION BY v.txn_id ORDER BY v.status = 'PENDING', v.delivery_no DESC) = 1
