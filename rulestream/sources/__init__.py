"""Typed readers and writers of the input tables, and bus message parsing."""
