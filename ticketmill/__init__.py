"""LLM-based support ticket triage and prompt evaluation on Apache Spark."""
