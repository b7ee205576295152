"""gazetteer: load a hierarchical address registry and search it with Spark.

The registry arrives as a full release plus weekly delta releases of
per-region address and house files.  The package loads them into partitioned
tables, resolves every address through its chain of parents into a readable
line and a structured path, attaches deduplicated houses, and answers
case-insensitive pattern searches that return addresses first and houses
after them.  Everything is a DataFrame job; see README.md for the layout.
"""
