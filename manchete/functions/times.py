"""Local timestamps (TIMESTAMP_NTZ) as literals.

Landing and receipt times are wall-clock times without a zone. A Python
``datetime`` passed to ``lit`` would become a zone-aware timestamp read in
the process's zone and shift when cast; going through its ISO text keeps the
wall-clock value whatever the session or machine zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_local_datetime(value) -> _dt.datetime:
    """A wall-clock ``datetime`` from a ``datetime`` or ISO text."""
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value)
    return value.replace(tzinfo=None)


def local_timestamp(value) -> Column:
    """A TIMESTAMP_NTZ literal with exactly the wall-clock value given."""
    return F.lit(as_local_datetime(value).isoformat(sep=" ")).cast("timestamp_ntz")
