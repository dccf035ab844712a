"""Batch jobs, organized by domain.

Each module has two layers: DataFrame transformations that other plans can reuse, and ``@job`` entry points that read
their tables from an input directory. Jobs that write output also take an ``output_dir``.
"""
