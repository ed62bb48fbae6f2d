"""Column expressions shared by the jobs: time, tokens, JSON fields and numbers."""
