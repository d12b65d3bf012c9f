import sys

from jobdeck.cli import main

sys.exit(main())
