"""Entry point for ``python -m meterhouse``."""

import sys

from meterhouse.cli import main

sys.exit(main())
