"""Column rules built from Spark functions: text, dates, numbers, bands."""
