"""Logical plans for each layer, shared by batch jobs, streams and reports."""
