"""Data profiling, validation and audits for the landing folder and each layer."""
