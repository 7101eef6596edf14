"""Run ``python -m bazaar``; see ``bazaar.cli``."""

import sys

from bazaar.cli import main

sys.exit(main())
