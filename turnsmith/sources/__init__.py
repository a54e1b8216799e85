"""Readers and writers for tables, directory trees, split directories, CSV exports and reports."""
