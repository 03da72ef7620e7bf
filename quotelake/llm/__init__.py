"""Prepare text corpora for training language models: filter, deduplicate, mix, pack and search.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless
documented otherwise, they handle edge cases as follows:

- Null text is treated as empty, and text is never truncated.
- A null ``doc_id`` sorts last.
- Rows with the same ``doc_id`` and text count as one document, and each gets the same result.
- Other columns are passed through, and a result column overwrites an input column of the same name.
- Empty input yields an empty result with the usual schema.
"""
