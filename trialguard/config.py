"""Thresholds and vocabularies shared by the checks and the rules."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# The six approved carriers, spelled exactly as the gate accepts them.
APPROVED_CARRIERS: tuple[str, ...] = (
    "Northwind Cold Freight",
    "Bluepine Logistics",
    "Arcturus Medtrans",
    "Halcyon Courier",
    "Tundra Express Care",
    "Quillon Cryo Services",
)

# Origin depots of the supply network.
DEPOTS: tuple[str, ...] = (
    "HUB-NORDIC",
    "HUB-IBERIA",
    "HUB-ALPINE",
    "HUB-PRAIRIE",
    "HUB-COASTAL",
    "HUB-MONSOON",
)

# Readings outside these bounds (degrees Celsius) cannot come from a working logger.
PLAUSIBLE_MIN_C = -50.0
PLAUSIBLE_MAX_C = 50.0


@dataclass(frozen=True)
class RuleConfig:
    """Parameters of the three business rules.

    ``as_of`` is the day enrollment is judged on; it is pinned rather than read from the
    wall clock so that a rerun gives the same gold rows.
    """

    breach_minutes: float = 30.0
    window_days: int = 3
    as_of: dt.date = dt.date(2026, 6, 30)
    carriers: tuple[str, ...] = field(default=APPROVED_CARRIERS)
