"""Prepare text for language model training: filtering, deduplication, redaction, mixing, packing and counting.

Operators read a document's text from ``text`` and its integer id from ``doc_id``. All other columns pass through
unchanged, unless an operator adds a column with the same name, which overwrites the existing one.
"""
