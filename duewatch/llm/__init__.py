"""Text corpus preprocessing for language model training: filtering, deduplication and tokenization.

Operators take a DataFrame of documents with an integer ``doc_id`` and a string ``text``. Unless
documented otherwise, they all handle edge cases the same way:

* Null text is treated as empty, and invalid UTF-8 is substituted with replacement characters.
* Text of any length is processed without truncation.
* Ids may be null or duplicated. Each input row produces its own output row.
* Extra columns are ignored regardless of name. Filtering operators pass them through unchanged.
* Empty input produces an empty result with the usual schema.
"""
