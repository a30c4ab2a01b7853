"""Column expressions: line parsing, event time, URL, status codes, zone-free time arithmetic."""
