"""Readers and writers for CSV exports, snapshots, the store and scratch space."""
