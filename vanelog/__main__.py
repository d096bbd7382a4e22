import sys

from vanelog.cli import main

sys.exit(main())
