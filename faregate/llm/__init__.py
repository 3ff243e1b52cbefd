"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own interface and, below it, the job that applies the
operator to the stored `documents`, `benchmark`, `labels` or `conversations` table of a folder.
Nothing else in the library imports this subpackage.
"""
