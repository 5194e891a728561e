"""End-to-end batch jobs: each reads landed tables and returns a DataFrame."""
