"""Consensus and per-forecaster gaps to the central bank staff forecast."""
