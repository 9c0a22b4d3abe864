"""Analytics on cleaned flight data. Each analysis first aggregates flights to a bounded grain."""
