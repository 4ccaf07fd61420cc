"""Readers and writers: input tables, delivered files, Bronze, the lake and scratch space."""
