"""Readers and writers for input tables, monthly files, result files and stored tables."""
