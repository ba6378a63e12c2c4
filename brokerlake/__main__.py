"""Entry point for `python -m brokerlake` and for `spark-submit`."""

from brokerlake.cli import main

if __name__ == "__main__":
    main()
