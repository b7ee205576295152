"""DataFrame operators of the registry: loading, hierarchy, search tables and search."""
