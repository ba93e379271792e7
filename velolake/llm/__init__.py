"""Preparing text for language-model training: filtering, deduplication,
scoring, mixing, packing and storage of document tables.

Nothing outside this package imports it.
"""
