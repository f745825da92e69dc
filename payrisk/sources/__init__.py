"""Data I/O: schemas, the warehouse, raw text lines, persisted tables and scratch storage."""
