"""Structured Streaming jobs that keep tables and alerts current between batch runs."""
