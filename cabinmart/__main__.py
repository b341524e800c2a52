"""Entry point for `python -m cabinmart <job> ...` and spark-submit."""

import sys

from cabinmart.cli import main

if __name__ == "__main__":
    sys.exit(main())
