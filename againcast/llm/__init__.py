"""Operators that prepare a text corpus for training language models.

All operators take a DataFrame with ``doc_id`` and ``text`` columns and follow these conventions:

- Null text is treated as an empty string, and invalid UTF-8 bytes are treated as U+FFFD.
- Documents are processed whole, so task memory scales with the longest document.
- Every row is a document, even if its ID is null or duplicated; duplicate rows count as copies.
- Other columns are never read, so their names cannot collide with output columns.
- Empty input produces an empty result with the usual schema.
"""
