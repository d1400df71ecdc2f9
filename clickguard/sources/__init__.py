"""Readers for the clickstream tables, landed files, logs and item exports."""
