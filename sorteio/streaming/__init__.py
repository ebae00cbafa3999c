"""Structured Streaming ingestion of landing files into the star tables."""
