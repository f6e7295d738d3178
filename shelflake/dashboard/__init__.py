"""Dashboard metrics computed from the gold mart and the monthly offers."""
