"""Column-level building blocks: dates, payload parsing, list parsing, names."""
