"""Entry point for ``python -m covermill`` and ``spark-submit``."""

from covermill.cli import main

if __name__ == "__main__":
    main()
