"""Column expressions for dates, money, account codes, labels and spreadsheet cells."""
