"""Readers, writers and tables that persist between job runs."""
