"""Column expressions: exact money arithmetic and the warehouse's business rules."""
