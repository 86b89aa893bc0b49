"""Operators that prepare a text corpus for training language models. Nothing else in the library depends on them.

Document operators require the `doc_id` and `text` columns. They return every input row with its
other columns unchanged, except that an output column overwrites an input column of the same name.
"""
