"""Entry point for ``python -m tastemap`` and for spark-submit."""

from tastemap.cli import main

if __name__ == "__main__":
    main()
