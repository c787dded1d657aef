"""Operators that turn a raw text corpus into training data for language models.

All operators follow these conventions, and each one documents its own edge cases:

- A document is a row with ``doc_id`` and ``text``. Null text is treated as empty. Texts are always
  processed whole, so task memory scales with the longest text.
- Other columns pass through regardless of name, unless a result column of the same name overwrites them.
- Ids should be unique and non-null, but this is not enforced. Rows with the same id and text
  get the same result, and a row with a null id never takes precedence over a row with an id.
- An empty input produces an empty result with the usual schema.
- Inputs are scanned more than once, so they should be materialized. Intermediate results are written to
  ``spark.checkpoint.dir``, where they survive executor loss.
"""
