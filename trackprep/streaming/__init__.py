"""Structured Streaming jobs: incremental link acceptance, hourly listing counts, exact-repeat
removal and upserted reply tables."""
