"""Operators that prepare a text corpus for training language models.

Includes filtering, deduplication, decontamination, search and tokenization. Nothing else in
Tillhouse depends on this package, and it is the only one that requires the ``tokenizers`` and
``sentencepiece`` libraries.
"""
