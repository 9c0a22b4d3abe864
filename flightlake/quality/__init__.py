"""Data-quality checks. Each returns a report as a DataFrame; jobs decide whether to fail."""
