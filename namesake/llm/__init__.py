"""Prepare text corpora for language-model training: filter, deduplicate, score, pack and store.

Unless documented otherwise, each operator takes a DataFrame of documents and follows these rules:

- It reads only `doc_id` and `text`. Other columns never affect the result, regardless of their
  names: reports omit them, and filters (`drop_*`) pass them through unchanged.
- Each row is one document. Null or duplicate `doc_id` values are preserved.
- Null text is treated as an empty string, and text is never truncated.
- Empty input produces empty output.
"""
