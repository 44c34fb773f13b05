"""Banking: stage transactions and currency rates, and report daily metrics in the base currency."""
