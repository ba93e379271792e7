"""Structured Streaming jobs: continuous ingest of journey extract files and
reports kept current as the fact table grows."""
