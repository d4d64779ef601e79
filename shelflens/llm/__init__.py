"""Operators that prepare a text corpus for training language models.

Documents are passed as a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless noted otherwise:

- Null text is treated as an empty string, and texts are never truncated.
- Rows with the same ``doc_id`` are treated as duplicates of one document, and each gets that document's result.
  A row with a null id gets a very low surrogate id derived from its text, so it sorts first.
- Other columns are never read. If they are passed through, an output column overwrites an input column of the same name.
- Empty input produces an empty result with the usual schema.
"""
