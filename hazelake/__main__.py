"""Entry point for ``python -m hazelake``."""

from hazelake.cli import main

if __name__ == "__main__":
    main()
