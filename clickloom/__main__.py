"""CLI entry point. Run `python -m clickloom`, or pass this file to spark-submit."""

from clickloom.cli import main

if __name__ == "__main__":
    main()
