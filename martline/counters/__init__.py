"""Counter marts of ordered quantities per user by product and category, and derived analytics."""
