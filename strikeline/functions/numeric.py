"""Numeric column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even_exact(x: Column, places: int) -> Column:
    """Round a double to `places` decimals, half to even, on its exact binary value.

    This matches Python's round(x, places): 0.14005 (stored slightly above
    the tie) gives 0.1401, where bround, which rounds the shortest decimal
    text, gives 0.14. The formatter works on the exact value and stays JVM-side.
    """
    text = F.regexp_replace(F.format_number(x, places), ",", "")
    return F.when(x.isNotNull() & ~F.isnan(x), text.cast("double"))
