"""Readers and writers for CSV files, topics, lake tables and relational databases."""
