import sys

from navlake.cli import main

sys.exit(main())
