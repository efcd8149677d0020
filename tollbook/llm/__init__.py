"""Operators that turn a text corpus into training data. No other package depends on them.

They take DataFrames with `doc_id` and `text` (documents), `page_id`, `url` and `html` (pages), or
`vec_id` and `embedding` (vectors). Unless an operator's docstring says otherwise:

- Null text is treated as empty, and text of any length is processed without truncation.
- Each input row produces its own result, even if its id is null or the row is a duplicate.
- Empty input produces an empty result with the usual schema.
- Extra columns never affect the result. Added columns overwrite existing ones of the same name.
"""
