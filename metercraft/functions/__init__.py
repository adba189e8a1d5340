"""Column expressions: line parsing, time and window arithmetic, billing values."""
