"""Streaming jobs that update stored tables as files arrive. Late-arriving rows are never dropped."""
