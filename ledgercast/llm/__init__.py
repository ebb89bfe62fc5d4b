"""Operators that prepare a text corpus for training language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column. All operators treat null text as empty,
process texts of any length without truncation, and return an empty result for empty input. Operators that add
columns overwrite existing columns of the same name and preserve all others.
"""
