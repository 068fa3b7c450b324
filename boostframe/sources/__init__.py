"""Readers and writers for tables, CSV files, stored ensembles and versioned directories."""
