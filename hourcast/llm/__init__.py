"""Operators that prepare a text corpus for language-model training.

All operators follow these conventions:

- Unless documented otherwise, an operator returns every input row, including duplicates, with its result
  columns added. Result columns overwrite input columns of the same name; all others pass through unchanged.
- Null text is treated as an empty string, and text is never truncated, regardless of length.
- An empty input produces an empty result with the same output schema.
- Intermediate results that are read twice are stored in the directory set by ``spark.checkpoint.dir``.
"""
