"""Readers and writers for input tables, CSV batches and job outputs."""
