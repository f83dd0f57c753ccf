"""Batch jobs that read input folders or tables and write reports and stage outputs."""
