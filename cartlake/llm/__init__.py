"""Prepare text for language model training: extraction, filtering, deduplication, counting and mixing.

Operators take a DataFrame of documents (`doc_id`, `text` and any other columns) and return each input row exactly once
with result columns added. These rules apply to all operators; see each docstring for operator-specific behavior.

- Null text is treated as an empty string, and text is never truncated.
- `doc_id` may be null or non-unique. Each row is a separate document, so repeated rows count as duplicates.
- A result column replaces an input column of the same name. All other columns pass through, regardless of name.
- Empty input produces empty output.
"""
