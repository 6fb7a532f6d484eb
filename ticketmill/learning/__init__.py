"""Lightweight models trained on stored data, used as baselines and to support prompt development."""
