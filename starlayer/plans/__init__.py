"""Warehouse jobs: silver, star schema, analytics, reports, checks, loads, merges, models."""
