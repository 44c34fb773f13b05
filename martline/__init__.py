"""Spark jobs that turn offer, order and payment events into data marts."""
