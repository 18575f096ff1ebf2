"""Build change plans from saved listings only, without reading or modifying any objects."""
