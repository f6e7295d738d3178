"""Readers and writers for input tables, landing files, HTML, layer tables and job state."""
