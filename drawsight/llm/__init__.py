"""Text corpus preparation for language-model training: filtering, deduplication, scoring, tokenization and packing.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. Unless documented otherwise, each one

- treats null text as an empty string and never truncates long text;
- returns an empty result for empty input;
- ignores columns it does not need. If it returns the input columns, its output columns overwrite any of the same name.

Nothing else in the library imports this package.
"""
