"""Entry point for ``python -m casewright`` and ``spark-submit``."""

from casewright.cli import main

if __name__ == "__main__":
    main()
