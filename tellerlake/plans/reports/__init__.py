"""Volume, account, balance, customer and branch reports built from silver tables."""
