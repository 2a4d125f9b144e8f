"""Build, curate, report on and export the wide table of all sample metadata."""
