"""Utilities for reading, auditing and migrating legacy stores of pipelines (chains)."""
