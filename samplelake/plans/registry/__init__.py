"""Download and checksum genome files, and keep the registry in sync with the download folder."""
