"""Structured Streaming jobs: topic in, stored readings, alerts and window summaries out.

Every job reuses the batch operators on a streaming DataFrame; only the
sinks, checkpoints and triggers live here. File sinks plus checkpoints give
exactly-once output: a restarted job resumes from its last committed offsets
and never stores a record twice.
"""
