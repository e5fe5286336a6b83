import sys

from hoopmart.cli import main

sys.exit(main())
