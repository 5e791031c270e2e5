"""Column expressions: JSON fields, strict casts, descriptors, dates and table names."""
