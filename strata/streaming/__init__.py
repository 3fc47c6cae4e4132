"""Structured Streaming versions of the incremental jobs.

Streams read a *landing folder* that extraction runs write into (one or more
files per run) and run with ``trigger(availableNow=True)``: everything
landed so far is processed, then the query stops.  Checkpoints live under
the work root, so a stopped job restarts where it left off and file sinks
commit each micro-batch exactly once.
"""
