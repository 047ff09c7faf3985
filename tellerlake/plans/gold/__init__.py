"""Gold layer: materialized data marts for transactions, accounts, branches and customers."""
