"""Column expressions that read scraped text. All are native, and none fails under ANSI mode."""
