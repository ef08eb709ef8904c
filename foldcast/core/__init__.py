"""Core utilities used by all other packages: shared storage, table helpers and size checks."""
