"""Analyses for each dataset, implemented as DataFrame transformations."""
