"""Column expressions, and the small per-page helpers that run inside tasks."""
