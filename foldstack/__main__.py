"""Run a job with ``python -m foldstack``, or by passing this file to ``spark-submit``."""

from foldstack.cli import main

if __name__ == "__main__":
    main()
