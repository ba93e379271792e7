"""Readers for the raw inputs and readers/writers for the lake tables."""
