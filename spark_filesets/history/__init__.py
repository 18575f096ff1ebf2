"""Historical analysis of listing snapshots, storage change events and transfer logs."""
