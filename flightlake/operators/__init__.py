"""Generic DataFrame operators with no flight-specific logic."""
