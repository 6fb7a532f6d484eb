"""Evaluation of stored answers against ground-truth labels and across experiments."""
