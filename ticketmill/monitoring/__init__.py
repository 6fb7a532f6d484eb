"""Data quality audits for labels and drafts, and usage metrics for runs and endpoints."""
