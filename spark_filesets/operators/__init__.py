"""Operators that select, read, write, copy, move, delete and sync objects."""
