"""Ingest raw source files into the input tables for downstream jobs."""
