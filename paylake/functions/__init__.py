"""Column rules for the raw text fields, exact money arithmetic and skew-safe running totals."""
