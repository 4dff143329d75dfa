"""Reusable DataFrame operators: dedupe, ranking, sessions, quantiles, graphs."""
