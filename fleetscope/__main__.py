"""Entry point for ``python -m fleetscope`` and ``spark-submit fleetscope/__main__.py``."""

from fleetscope.cli import main

if __name__ == "__main__":
    main()
