"""Column expressions shared by the batch, request and streaming paths."""
