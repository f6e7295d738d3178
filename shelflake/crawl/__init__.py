"""Crawl processing: turn the URL list, result pages and rating popovers into raw listing files."""
