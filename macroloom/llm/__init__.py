"""Corpus preprocessing for language model training: extraction, filtering, deduplication, mixing and packing.

Nothing else in the library depends on this package. See ``README.md`` in this directory for an overview of the operators.
"""
