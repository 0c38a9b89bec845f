"""Schemas, raw-table readers, CSV landing files, the table catalogue and the
synthetic generator."""
