"""Column-level functions: envelope schemas, JSON, time and generator expressions."""
