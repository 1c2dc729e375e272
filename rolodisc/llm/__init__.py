"""Operators that turn raw pages and documents into training data for language models.

Each operator takes and returns a DataFrame; ``jobs`` binds them to a directory of tables. Unless
documented otherwise, operators handle edge cases as follows:

- Null text is treated as empty. Long texts are never truncated.
- Only the documented columns are read. Others are ignored, even if named like an output column.
- Each input row produces one output row, so duplicate rows and null ids are preserved.
- Empty input produces an empty result with the usual schema.
"""
