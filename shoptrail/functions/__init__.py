"""Column expressions: payload decoding and parsing, text and time helpers."""
