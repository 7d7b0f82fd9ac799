"""Column expressions: payload decoding, parsing, time conversions, line formats, rule checks."""
