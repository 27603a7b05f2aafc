"""Column expressions: token parsing, vector math and Java-style number text."""
