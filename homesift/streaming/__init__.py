"""Incremental jobs that keep the sales table and the extract current as sales arrive."""
