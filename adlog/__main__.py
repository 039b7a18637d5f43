"""Entry point for ``python -m adlog``."""

from adlog.cli import main

main()
