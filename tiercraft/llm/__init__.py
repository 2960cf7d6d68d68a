"""Operators that prepare a text corpus for training a language model.

All operators take a DataFrame of documents with ``doc_id`` and ``text`` columns and follow these conventions:

- Null text is treated as an empty string, and text is never truncated.
- A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
- Extra input columns are never read, so they cannot collide with an operator's internal columns.
- Cross-document operators drop rows with a null ``doc_id`` and deduplicate the rest by ``doc_id``
  (``frames.deduplicate_by_key``). Per-document operators return a result for every input row.
- Empty input produces an empty result with the usual output schema.
"""
