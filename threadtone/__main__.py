"""Run the CLI with ``python -m threadtone``, or pass this file to ``spark-submit``."""

from threadtone.cli import main

if __name__ == "__main__":
    main()
