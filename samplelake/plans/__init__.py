"""The jobs, by subject.

In each package the job modules take DataFrames, stores and locations. ``queries`` runs those jobs on a
snapshot folder, with all output in scratch space, and ``sql`` states the same results in DuckDB's SQL as
an independent check.
"""
