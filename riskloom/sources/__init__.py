"""Readers and writers for tables, CSV files, topics and crash-safe directories."""
