"""Static analysis of stored SQL: statements, query fingerprints and lineage. Referenced tables need not exist."""
