"""LLM training data preparation: filtering, deduplication, redaction, tokenization and archive processing.

Nothing else in the library imports this package. Its operators read only their documented columns, so extra
input columns never affect the result, regardless of their names.
"""
