"""Entry point for `python -m tenderloom`."""

from tenderloom.cli import main

main()
