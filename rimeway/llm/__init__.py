"""Operators that prepare a text corpus for training language models.

Documents are rows with ``doc_id`` and ``text``. Input may contain nulls in any column, duplicate
rows and extra columns with any names. Operators pass extra columns through or ignore them, and
overwrite only those that share a name with an output column. Empty input produces an empty result
with the usual schema.
"""
