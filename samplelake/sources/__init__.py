"""Readers and writers for stored tables, SQLite, delimited text, folders of files and downloads."""
