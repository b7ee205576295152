"""End-to-end jobs over a folder of release tables; each takes (spark, root)."""
