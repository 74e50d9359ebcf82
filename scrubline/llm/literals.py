"""Bounded lookup arrays as literals inside expressions."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_literal(values: Sequence[float | int], element: str) -> Column:
    """One constant array, parsed once when the plan is optimized."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element}>")
