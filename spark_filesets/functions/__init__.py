"""Column expressions and skew-resistant utilities shared by all jobs."""
