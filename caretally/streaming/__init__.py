"""Structured Streaming jobs that incrementally update register tables as export files arrive."""
