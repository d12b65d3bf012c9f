"""Operators that turn a raw text corpus into training data for language models.

The text operators read ``doc_id`` and ``text`` and ignore all other columns, regardless of name. They handle edge
cases consistently: null text is treated as empty, rows with a null id are dropped because they cannot be referenced,
texts are never truncated, and empty input produces empty output. Different texts that share an id are treated as
separate documents and reported under that id. Each operator documents how it handles ties and duplicate rows.
"""
