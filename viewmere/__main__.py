"""Entry point for ``python -m viewmere`` and ``spark-submit``."""

from viewmere.cli import main

if __name__ == "__main__":
    main()
