"""Sequence typing, the per-run results table, and the population structure of allele profiles."""
