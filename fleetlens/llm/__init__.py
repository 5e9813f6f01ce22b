"""Preparing text corpora for language-model training.

Each module holds one operator on DataFrames of texts: ``toxicity``, ``pii``,
``warc``, ``licenses``, ``bpe``, ``decontaminate``, ``simhash``, ``repeats``,
``quality``, ``chat``, ``alignment``, ``merkle`` and ``windows``. ``queries`` applies
them to a folder of tables.

Shared conventions: an operator reads only the columns it is told to, so other
columns pass through untouched; a null text counts as an empty one; an empty
table gives an empty result; repeated rows are each kept.
"""
