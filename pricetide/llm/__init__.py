"""Operators that prepare text corpora for training language models.

Nothing else in the library depends on this package. Unless documented otherwise, a document
operator reads only ``doc_id`` and ``text``, so other columns may have any name. It treats null
text as empty, never truncates text, returns one row per input row even when ids are null or
duplicated, and returns no rows for an empty table.
"""
