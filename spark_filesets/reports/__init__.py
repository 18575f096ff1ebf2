"""Reports on a single snapshot of a collection: contents, layout and duplicates."""
