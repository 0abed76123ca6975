"""Key normalisation for joining records whose ids were typed by hand."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_PATIENT = r"^PT-(.+)-(\d+)$"


def normalise_key(text: Column) -> Column:
    """Outer spaces removed and upper-cased."""
    return F.upper(F.trim(text))


def patient_site(patient_id: Column) -> Column:
    """The site of a patient id ``PT-<site>-<digits>`` (normalised), or null.

    The site is the text between the leading ``PT-`` and the last ``-``.
    """
    key = normalise_key(patient_id)
    return F.when(key.rlike(_PATIENT), F.regexp_extract(key, _PATIENT, 1))
