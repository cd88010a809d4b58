"""Entry point for `python -m spreadscout` and `spark-submit`."""

from spreadscout.cli import main

if __name__ == "__main__":
    main()
