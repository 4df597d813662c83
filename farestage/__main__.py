"""Entry point for ``python -m farestage`` and spark-submit."""

from farestage.cli import main

if __name__ == "__main__":
    main()
