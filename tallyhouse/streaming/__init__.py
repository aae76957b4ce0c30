"""Structured Streaming jobs that keep stored tables current as source files arrive."""
