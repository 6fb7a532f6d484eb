"""Streaming jobs that incrementally update a store as files arrive."""
