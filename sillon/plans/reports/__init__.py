"""Lookup queries, KPIs and statistics."""
