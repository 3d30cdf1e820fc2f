"""Operators that prepare text corpora for training language models.

They take DataFrames with a ``text`` column and, where order or identity matters, an integer
``doc_id``. Unless documented otherwise:

- Null text is treated as an empty string, and texts are never truncated.
- Each input row produces one output row, including duplicate rows and rows with a null or
  non-unique id. Empty input produces empty output.
- Other columns pass through unchanged, except that a result column replaces one of the same name.

Nothing else in the library depends on this package.
"""
