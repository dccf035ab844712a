"""Structured Streaming jobs that incrementally update output tables as input files arrive.

No job uses a watermark: late data is never dropped, and results do not depend on arrival order or micro-batch
boundaries. Each run processes the files added since the last one, so schedule it to match the required freshness.
"""
