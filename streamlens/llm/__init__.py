"""Operators that clean, score and tokenize a text corpus for training language models.

Nothing else in the library depends on this package. All operators follow these conventions:

- Null text is treated as an empty string, and invalid UTF-8 bytes as U+FFFD.
- Unused columns pass through unchanged regardless of their names, except that an output column
  overwrites an input column with the same name.
- Empty input produces an empty result with the normal output schema.
"""
