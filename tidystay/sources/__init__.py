"""I/O utilities for reading deliveries and feeds, and for writing and publishing tables."""
