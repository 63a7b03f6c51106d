"""Readers and writers: CSV exports, lake tables, message topics, databases and scratch space."""
