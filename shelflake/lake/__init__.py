"""Batch jobs that load, update, repair and register the bronze, silver and gold tables."""
