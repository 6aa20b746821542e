"""Column expressions: cleaning, decoding, money and calendar arithmetic."""
