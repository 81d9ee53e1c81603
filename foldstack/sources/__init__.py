"""Readers and writers for tables, CSV files and saved model runs."""
