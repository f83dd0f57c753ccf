"""Data mining for meter readings, news feeds and newswire archives on Apache Spark."""

__version__ = "0.1.0"
