"""Data I/O: explicit schemas, shared storage, text exports and databases."""
