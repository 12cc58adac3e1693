"""End-to-end jobs: each takes (spark, source folder) and returns a DataFrame."""
