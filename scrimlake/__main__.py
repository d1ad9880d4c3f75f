"""Entry point for `python -m scrimlake` and spark-submit."""

from scrimlake.cli import main

if __name__ == "__main__":
    main()
