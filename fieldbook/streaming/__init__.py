"""Structured Streaming jobs that keep the harvested fields and the master current as documents and form responses land."""
