"""Column expressions: strict JSON documents and case-folded text matching."""
