"""Makes the library importable and offers the shared fixtures."""

from __future__ import annotations

import sys
from pathlib import Path

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

from spark_fixtures import data_root, sf01, spark

__all__ = ["data_root", "sf01", "spark"]
