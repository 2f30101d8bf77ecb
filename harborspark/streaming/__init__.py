"""Structured Streaming jobs that keep a store up to date with exactly-once semantics.

Every ``start_`` function takes a trigger ``interval``. If set, the query runs until stopped.
Otherwise it processes the available data and terminates, and the next run resumes from there.
"""
