"""Column expressions: tariff rules, business time, and text rules of the dumps."""
