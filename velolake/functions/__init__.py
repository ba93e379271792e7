"""Column expressions: parsing, calendar attributes, geometry, text and averages.

All of them are built from Spark SQL built-ins, so they run inside whole-stage
codegen with no Python evaluation.
"""
