"""Column expressions: text cleaning, date labels and export cell formats."""
