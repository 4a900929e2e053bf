"""Column expressions: payload decoding, UTC time arithmetic and URL handling."""
