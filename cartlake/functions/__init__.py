"""Column expressions: parsing, money, business rules, geography and text."""
