"""Resolve Portuguese publication labels into dates.

Search results label each headline with a display text relative to the
moment of the search: ``10 horas atrás``, ``Ontem``, ``3 dias atrás`` or an
absolute ``9 de dez. de 2023`` (the year may be left out). All functions here
are native column expressions, so they stay inside whole-stage code
generation; none of them can raise on a malformed label, whatever the ANSI
setting, because every cast is a ``try_cast``.

Labels are matched after trimming U+0020 from both ends, with NULL read as
``''``. Patterns are unanchored (they match anywhere), and ``\\d`` and ``\\w``
are ASCII classes. The first rule that applies decides the date:

1. contains ``N horas|minutos|hora atrás``  -> the run date (whatever N is)
2. equals ``Ontem``                         -> the run date minus one day
3. contains ``N dias atrás`` (N fits an INT) -> the run date minus N days
4. contains ``D de mmm.``                    -> that day and month, with the
   year from ``D de mmm. de YYYY`` or else the run date's year; NULL when the
   month is unknown, the date impossible or the year under four digits
5. anything else                             -> NULL
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns of the label grammar, as the search site writes them.
SAME_DAY_PATTERN = r"\d+ (horas|minutos|hora) atrás"
YESTERDAY_LABEL = "Ontem"
DAYS_AGO_PATTERN = r"(\d+) dias atrás"
DAY_MONTH_PATTERN = r"(\d{1,2}) de (\w+)\."
YEAR_PATTERN = r"\d{1,2} de \w+\. de (\d+)"

# Portuguese month abbreviations, January to December, in exact lower case.
MONTH_ABBREVIATIONS = [
    "jan", "fev", "mar", "abr", "mai", "jun",
    "jul", "ago", "set", "out", "nov", "dez",
]

LABEL_CASES = [
    "same_day",
    "yesterday",
    "days_ago",
    "absolute_with_year",
    "absolute_no_year",
    "other",
]
"""Names of the resolution rules, in the order they are tried."""


def as_date_column(run_date) -> Column:
    """A run date given as ``date``, ISO text or a DATE column."""
    if isinstance(run_date, Column):
        return run_date
    if isinstance(run_date, str):
        run_date = _dt.date.fromisoformat(run_date)
    return F.lit(run_date)


def clean_label(label: Column) -> Column:
    """The label as the rules see it: U+0020 trimmed, NULL read as ''."""
    return F.coalesce(F.trim(label), F.lit(""))


def day_text(label: Column) -> Column:
    """Day written in an absolute label ('' when absent)."""
    return F.regexp_extract(label, DAY_MONTH_PATTERN, 1)


def month_token(label: Column) -> Column:
    """Month token written in an absolute label ('' when absent)."""
    return F.regexp_extract(label, r"\d{1,2} de (\w+)\.", 1)


def year_text(label: Column) -> Column:
    """Year written in an absolute label ('' when absent)."""
    return F.regexp_extract(label, YEAR_PATTERN, 1)


def default_year(label: Column, run_date) -> Column:
    """The written year, or the run date's four-digit year when none is written."""
    written = year_text(label)
    run_year = F.year(as_date_column(run_date)).cast("string")
    return F.when(written == "", run_year).otherwise(written)


def month_number(token: Column) -> Column:
    """Two-digit month number of an exact lower-case abbreviation, else NULL."""
    pairs = []
    for i, name in enumerate(MONTH_ABBREVIATIONS, start=1):
        pairs += [F.lit(name), F.lit(f"{i:02d}")]
    return F.try_element_at(F.create_map(*pairs), token)


def absolute_date(label: Column, run_date) -> Column:
    """The calendar date an absolute label names, or NULL.

    The text ``yyyy-mm-dd`` is assembled and parsed with ``try_cast``, which
    yields NULL for impossible dates (31 de abr.) and years under four digits.
    """
    text = F.concat(
        default_year(label, run_date),
        F.lit("-"),
        month_number(month_token(label)),
        F.lit("-"),
        F.lpad(day_text(label), 2, "0"),
    )
    return text.try_cast("date")


def yesterday_offset(label: Column) -> Column:
    """1 when the label is exactly 'Ontem', else NULL."""
    return F.when(label == YESTERDAY_LABEL, F.lit(1))


def days_ago_offset(label: Column) -> Column:
    """N of the first 'N dias atrás', NULL when absent or beyond INT."""
    return F.nullif(F.regexp_extract(label, DAYS_AGO_PATTERN, 1), F.lit("")).try_cast("int")


def same_day_offset(label: Column) -> Column:
    """Relative offset in days: hours/minutes 0, yesterday 1, N days N."""
    return (
        F.when(label.rlike(SAME_DAY_PATTERN), F.lit(0))
        .when(label == YESTERDAY_LABEL, F.lit(1))
        .otherwise(days_ago_offset(label))
    )


def resolve_date(label: Column, run_date) -> Column:
    """Publication date of a (cleaned) label for a run date, or NULL."""
    run = as_date_column(run_date)
    offset = same_day_offset(label)
    return F.when(offset.isNotNull(), F.date_sub(run, offset)).otherwise(
        absolute_date(label, run)
    )


def label_case(label: Column) -> Column:
    """Name of the first rule that applies to a (cleaned) label."""
    absolute = label.rlike(DAY_MONTH_PATTERN)
    return (
        F.when(label.rlike(SAME_DAY_PATTERN), F.lit("same_day"))
        .when(label == YESTERDAY_LABEL, F.lit("yesterday"))
        .when(days_ago_offset(label).isNotNull(), F.lit("days_ago"))
        .when(absolute & label.rlike(YEAR_PATTERN), F.lit("absolute_with_year"))
        .when(absolute, F.lit("absolute_no_year"))
        .otherwise(F.lit("other"))
    )
