"""Structured Streaming jobs: proposals matched as they arrive, running organisation totals."""
