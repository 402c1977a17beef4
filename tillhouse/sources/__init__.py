"""Readers and writers for files, the raw layer, catalog tables and relational databases."""
