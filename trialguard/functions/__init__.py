"""Column-level building blocks: exact rounding, time-zone-free time arithmetic, key
normalisation and row fingerprints. All are native Spark expressions."""

from trialguard.functions.keys import normalise_key, patient_site
from trialguard.functions.rounding import round_half_even
from trialguard.functions.rows import row_fingerprint
from trialguard.functions.time import (
    iso_utc_text,
    minutes_between,
    parse_iso_instant,
    utc_date,
    utc_midnight,
)

__all__ = [
    "iso_utc_text",
    "minutes_between",
    "normalise_key",
    "parse_iso_instant",
    "patient_site",
    "round_half_even",
    "row_fingerprint",
    "utc_date",
    "utc_midnight",
]
