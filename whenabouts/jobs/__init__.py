"""Batch jobs. Each takes its inputs, an output path and settings, and writes its result to storage."""
