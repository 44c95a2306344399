"""Structured Streaming jobs: click counting, archiving, lookups, word counts and upserts."""
