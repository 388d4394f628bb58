"""Column expressions: number parsing, Java-style number printing, vector math."""
