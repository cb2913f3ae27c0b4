"""Column expressions for timestamps, numbers, strings, XML and JSON."""
