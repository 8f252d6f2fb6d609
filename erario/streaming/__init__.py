"""Structured Streaming jobs: continuous fiscal load, live funnel, running totals."""
