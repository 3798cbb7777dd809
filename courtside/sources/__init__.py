"""Schemas, table readers, Bronze landing and vector-index snapshots."""
