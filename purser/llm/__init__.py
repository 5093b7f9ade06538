"""Text corpus preprocessing for language model training. No other part of the library depends on this package.

Each operator takes a DataFrame of documents, the name of its text column and, where needed, the name of its
integer id column. All operators follow the same conventions:

- Null text is treated as an empty string, and text is never truncated.
- Every input row is treated as a document, including duplicate rows and rows without an id.
- Empty input produces an empty result with the usual schema.
- Other columns may have any name. An output column overwrites an input column of the same name.
"""
