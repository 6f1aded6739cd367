"""Structured Streaming front ends: continuous ingest, running counts and refresh."""
