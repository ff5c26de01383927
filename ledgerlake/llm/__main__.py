"""CLI entry point for corpus jobs: ``python -m ledgerlake.llm JOB DATA_DIR [options]``."""

import sys

from ledgerlake.cli import main

if __name__ == "__main__":
    sys.exit(main(packages=["llm"]))
