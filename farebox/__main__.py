"""Entry point for ``python -m farebox`` and ``spark-submit``."""

from farebox.cli import main

raise SystemExit(main())
