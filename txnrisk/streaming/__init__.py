"""Structured Streaming jobs.

Each class keeps its tables and checkpoint under one directory, and its ``start`` method accepts any streaming
DataFrame with the declared schema. Writes are versioned by micro-batch ID, so a restart neither loses nor
duplicates rows. Late data is never dropped. Each class has a companion function that takes a session and a
data directory, replays stored tables through the stream and returns the final result.
"""
