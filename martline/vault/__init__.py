"""The order Data Vault: hubs, links and satellites loaded from enriched orders."""
