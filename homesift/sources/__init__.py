"""Readers and writers: raw tables, CSV, JDBC and saved extracts."""
