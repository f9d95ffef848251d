"""Structured Streaming jobs over arriving observations: deduplicated ingest,
running profiles and tallies, and scoring with a model fitted beforehand."""
