"""Audits and analyses of the five metadata tables."""
