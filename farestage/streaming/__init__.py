"""Structured Streaming jobs that incrementally update stored tables as ticket files arrive."""
