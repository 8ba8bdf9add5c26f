"""Routine health checks for raw tables, and audits of published tables."""
