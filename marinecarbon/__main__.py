"""``python -m marinecarbon``: see :mod:`marinecarbon.cli`."""

import sys

from marinecarbon.cli import main

sys.exit(main())
