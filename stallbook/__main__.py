"""CLI entry point for `python -m stallbook` and spark-submit."""

from stallbook.cli import main

raise SystemExit(main())
