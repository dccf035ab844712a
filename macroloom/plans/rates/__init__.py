"""Ingest, align and store daily interest rate series from downloaded files."""
