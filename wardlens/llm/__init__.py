"""Text corpus preparation for language model training: filtering, deduplication, mixing and packing.

Operators expect an integer ``doc_id`` column and a ``text`` column unless documented otherwise. Nothing else in
the library imports this subpackage.
"""
