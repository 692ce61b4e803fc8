"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own interface; ``jobs`` applies them
to the landed tables.  Nothing else in the package imports this folder.
"""
