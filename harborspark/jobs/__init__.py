"""Batch jobs that write to a store. Each commits once and is safe to rerun."""
