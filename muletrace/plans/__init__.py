"""Batch jobs: each reads lake tables, applies operators, and publishes tables and reports."""
