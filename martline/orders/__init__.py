"""Order staging: store raw order events and enrich them with user, restaurant and menu data."""
