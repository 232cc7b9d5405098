"""Operators that turn a text corpus into training data for language models.

Nothing else in the library imports this subpackage. All operators follow these conventions:

* They read `doc_id` and `text` (or `vec_id` and `embedding`) and ignore all other columns, so
  extra columns cannot cause name collisions.
* Null text is treated as an empty string. Text is never truncated.
* Every input row is a separate document: duplicate rows, duplicate ids and null ids each get
  their own result.
* Empty input produces an empty result with the usual schema.
"""
