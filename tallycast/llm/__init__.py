"""Text corpus preparation for language model training: filtering, deduplication, scoring and packing.

Nothing else in the library depends on this subpackage.
"""
