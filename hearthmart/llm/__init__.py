"""Operators that prepare text, web pages, conversations and embeddings as training data.

Nothing else in the library imports this package. Unless its docstring says otherwise, every document operator
follows the same rules:

- Null text is treated as empty, and long texts are never truncated.
- A null ``doc_id`` is a valid id. Rows with the same id but different text are different documents.
- Rows with the same id and text are duplicates of one document; each gets that document's result.
- Other columns pass through regardless of name, except that an output column replaces an input column of that name.
- Empty input returns an empty DataFrame with the usual schema.
"""
