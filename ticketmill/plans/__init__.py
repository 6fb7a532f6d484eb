"""Batch jobs that compose operators and write to a store."""
