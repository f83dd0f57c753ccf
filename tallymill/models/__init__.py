"""Distributed model fitting and batch scoring."""
