"""Preparing text and vectors for training language models.

Each module holds one operator with its own general interface: quality and
toxicity scoring, near-copy detection, removal of repeated passages and lines,
benchmark decontamination, personal-data spans, sequence packing, nearest
neighbours and WARC archives.  ``jobs`` applies them to a folder of tables.
"""
