"""Corpus preparation for language-model training: cleaning, deduplication, mixing and encoding.

Every operator takes a DataFrame of documents with an integer ``doc_id`` and a ``text`` column; some
also require ``source`` and ``lang``. In addition to its own rules, every operator follows these:

* Each input row is one document, even if its ``doc_id`` is null or the row is a duplicate.
* Null text is treated as an empty string. Texts are never truncated.
* Empty input produces an empty result with the usual schema.
* Extra columns are never read, regardless of their names. Reports omit them, and operators that
  return documents pass them through unchanged.
"""
