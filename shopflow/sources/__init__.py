"""Table and stream sources, and the keyed upsert sink."""
