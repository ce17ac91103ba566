"""CLI entry point for `python -m crowdgauge` and spark-submit."""

from crowdgauge.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
