import sys

from periapsis.cli import main

sys.exit(main())
