"""CLI entry point for ``python -m tripmart``."""

from tripmart.cli import main

raise SystemExit(main())
