"""Entry point for `python -m siftline` and `spark-submit`."""

from siftline.cli import main

main()
