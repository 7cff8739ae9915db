"""Structured Streaming builds of the reporting tables, fed by arriving view reports."""
