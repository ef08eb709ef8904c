"""CLI entry point for ``python -m foldcast``."""

import sys

from foldcast.cli import main

sys.exit(main())
