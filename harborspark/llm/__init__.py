"""Text preprocessing for language-model training: filter, deduplicate, scrub, mix, shard and pack.

A corpus is a DataFrame with an integer ``doc_id`` column and a string ``text`` column. Unless
documented otherwise, all operators follow these conventions:

- Null text is treated as an empty string, and text is never truncated, regardless of length.
- Every input row gets a result, even if its ID is null or duplicated. Empty input gives empty output.
- Other columns pass through unchanged, regardless of their names, except that an output column
  overwrites an input column of the same name.

Nothing else in the library depends on this package.
"""
