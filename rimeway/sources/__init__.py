"""I/O for stored tables, CSV feeds, object stores and shared scratch space."""
