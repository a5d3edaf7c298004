"""Readers and writers for the input tables, file archives and statistics record store."""
