"""Entry point for `python -m rosterlint.llm` and for `spark-submit`."""

from rosterlint.llm.cli import main

if __name__ == "__main__":
    main()
