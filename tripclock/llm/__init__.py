"""Operators that turn raw documents into training data for language models.

- Filtering: ``language``, ``quality``, ``toxicity``, ``urls`` and ``decontamination``.
- Deduplication and nearest-neighbour search: ``lines``, ``minhash`` and ``neighbours``.
- Output: ``packing``, ``records`` and ``sharding``.
- Analysis: ``alignment`` of two tokenizers, and ``filter_audit``.
- ``jobs`` applies each operator to the tables in an input directory.

A document is a row with an integer ``doc_id`` and a ``text`` column. Operators read only the columns
they specify, so extra columns may have any name. Nothing else in the library depends on this subpackage.
"""
