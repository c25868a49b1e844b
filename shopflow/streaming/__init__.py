"""Structured Streaming jobs built from the same operators as the batch reports.

Each job reads a table as a file stream, keeps one checkpoint folder per
query below its job folder, and writes idempotent outputs: file sinks for
append-only outputs and keyed upsert tables for everything that is corrected
in place.  ``availableNow`` runs replay all available input and stop, which
is also how the registered reports run them.
"""
