"""Readers and writers for extract files, delimited text, the warehouse and databases."""
