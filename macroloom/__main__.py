"""CLI entry point: ``python -m macroloom JOB INPUT_DIR OUTPUT_DIR [NAME=VALUE ...]``."""

from macroloom.cli import main

if __name__ == "__main__":
    main()
