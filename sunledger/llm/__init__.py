"""Text corpus preprocessing for language-model training: filtering, deduplication and tokenisation.

The package is optional; nothing else in the library depends on it. ``queries`` defines one job per
operator. Operators that add columns keep all rows and overwrite columns of the same name. Operators
that compare rows return one row per input row and ignore columns they do not need.
"""
