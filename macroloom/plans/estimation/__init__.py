"""Estimation samples, regressions and impulse responses."""
