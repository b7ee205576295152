"""Column expressions: the registry's formatting, parsing and matching rules."""
