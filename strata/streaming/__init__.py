"""Structured Streaming loads for bronze, silver, gold and rule counts."""
