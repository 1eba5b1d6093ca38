"""Severity bands of the dashboard's stat panels.

Each band starts at an inclusive lower bound; the first entry applies below
every bound. A null value has a null band.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Panel thresholds: (colour below the first bound, [(bound, colour), ...]).
PANEL_BANDS = {
    "delay_ms": ("green", [(1000.0, "yellow"), (5000.0, "red")]),
    "failed_total": ("green", [(10.0, "yellow"), (100.0, "red")]),
    "success_pct": ("red", [(95.0, "yellow"), (99.0, "green")]),
    "produced_total": ("green", [(1.0, "red")]),
    "processed_total": ("green", [(1.0, "red")]),
}


def band(value: Column, panel: str) -> Column:
    base, steps = PANEL_BANDS[panel]
    expr = F.when(value.isNull(), F.lit(None).cast("string"))
    for bound, colour in reversed(steps):
        expr = expr.when(value >= F.lit(bound), F.lit(colour))
    return expr.otherwise(F.lit(base))


def band_for_panel(value: Column, panel: Column) -> Column:
    """Band of ``value`` for the panel named in the ``panel`` column."""
    expr = None
    for name in PANEL_BANDS:
        branch = band(value, name)
        expr = F.when(panel == name, branch) if expr is None else expr.when(panel == name, branch)
    return expr
