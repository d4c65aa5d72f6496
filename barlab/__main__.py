"""Entry point for ``python -m barlab``."""

from barlab.cli import main

if __name__ == "__main__":
    main()
