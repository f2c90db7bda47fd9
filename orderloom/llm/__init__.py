"""Operators that turn a raw text corpus into training data for language models.

They read the ``doc_id`` and ``text`` columns and ignore all others, regardless of name. Null text
is treated as empty, and empty input produces empty output. Cross-document operators first apply
``corpus.select_deduplicated_texts``, which defines how null and duplicate ids are handled.
"""
