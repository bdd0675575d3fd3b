"""Text corpus preprocessing for language model training: filtering, deduplication, tokenisation and packing.

Operators take a DataFrame of documents with an integer `doc_id` and a `text` column. Unless
documented otherwise:

- null text is treated as empty, and long texts are never truncated;
- every input row produces a result, even if its `doc_id` is null or duplicated;
- other columns are passed through, except that output columns overwrite those with the same name;
- empty input produces an empty result with the usual schema.

The rest of the library does not depend on this package.
"""
