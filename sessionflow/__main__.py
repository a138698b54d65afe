"""Entry point for `python -m sessionflow` and for `spark-submit`."""

import sys

from sessionflow.cli import main

sys.exit(main())
