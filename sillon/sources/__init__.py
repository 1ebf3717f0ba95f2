"""Readers and writers for raw inputs, incoming text data, job outputs and serving tables."""
