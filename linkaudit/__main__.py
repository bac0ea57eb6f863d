import sys

from linkaudit.cli import main

sys.exit(main())
