"""Entry point for `python -m rosterlint` and for `spark-submit`."""

from rosterlint.cli import main

if __name__ == "__main__":
    main()
