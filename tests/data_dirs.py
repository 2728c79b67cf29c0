"""Where the landed test tables are: ``$TEST_DATA_DIR/<scale>``."""

from __future__ import annotations

import os


def tables_dir(scale: str) -> str:
    """Folder of landed tables at a scale (``sf0.001``, ``sf0.01``, ``odd``...)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)
