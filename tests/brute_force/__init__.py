"""Naive reference implementations of jobs not expressible in SQL. Each takes an input directory and returns dicts."""
