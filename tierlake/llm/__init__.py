"""Text preprocessing for language model training: filtering, deduplication, mixing and packing.

Unless documented otherwise, every operator takes a DataFrame with ``doc_id`` (a 64-bit integer)
and ``text`` columns. A *word* is a sequence of characters other than ASCII whitespace. Nothing
else in the library depends on this package.
"""
