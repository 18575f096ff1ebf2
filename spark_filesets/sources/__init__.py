"""Data sources and sinks: storage roots, listings and saved tables."""
