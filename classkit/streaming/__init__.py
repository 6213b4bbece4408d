"""Structured Streaming jobs: ingest, dedupe, upsert and scoring over arriving files.

State (seen paths, per-key aggregates) lives in the state store and is saved
with the checkpoint, so a stopped query resumes where it left off.  Sinks
are exactly-once: file sinks keep their own commit log, and keyed tables are
written per micro-batch into ``batch=<id>`` folders that a replayed batch
overwrites with the same rows.
"""
