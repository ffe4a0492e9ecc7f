"""Expressions for the congestion index and the traffic status and map style derived from it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

# Status labels expected by serving feed consumers, and the inclusive index thresholds for moderate and jammed.
FLUID = "Fluide"
MODERATE = "Modere"
JAMMED = "Embouteillage"
MODERATE_FROM, JAMMED_FROM = 20, 50

# Map style: the RGBA colour of each status, and the bar height per congestion index point.
STATUS_COLORS = {
    FLUID: [34, 139, 34, 160],
    MODERATE: [255, 165, 0, 160],
    JAMMED: [220, 20, 60, 160],
}
ELEVATION_PER_POINT = 50


def congestion_index(
    speed: str = "current_speed", free_flow: str = "free_flow_speed"
) -> Column:
    """Compute the percentage drop from the free-flow speed, which is negative when traffic exceeds that speed.

    The index is 0 if the free-flow speed is null or not positive. Otherwise, a null speed gives a null index.
    """
    return expr(f"if({free_flow} > 0, ({free_flow} - {speed}) / {free_flow} * 100, 0D)")


def is_jammed(index: str = "congestion_index") -> Column:
    """Check whether the index indicates a jam. Null counts as jammed, since missing data may mean a standstill."""
    return expr(f"coalesce({index} >= {JAMMED_FROM}, true)")


def traffic_status(index: str = "congestion_index") -> Column:
    """Map the congestion index to a status label, using ``is_jammed`` to identify jams."""
    non_jammed_status = expr(f"if({index} >= {MODERATE_FROM}, '{MODERATE}', '{FLUID}')")
    return when(is_jammed(index), JAMMED).otherwise(non_jammed_status)


def status_color(status: str = "status") -> Column:
    """Return the RGBA colour for a status, falling back to the ``FLUID`` colour for unknown statuses."""
    palette = ", ".join(
        f"'{label}', array{tuple(color)}" for label, color in STATUS_COLORS.items()
    )
    return expr(f"decode({status}, {palette}, array{tuple(STATUS_COLORS[FLUID])})")
