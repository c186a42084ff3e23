"""Column expressions for text parsing, the tariff calendar, money and price categories."""
