"""Column expressions used across the jobs. All run inside Spark's generated code."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelcast.functions import presets


def lit_map(mapping: Mapping) -> Column:
    """A literal map column; Catalyst folds it into a constant."""
    items = []
    for k, v in mapping.items():
        items += [F.lit(k), F.lit(v)]
    return F.create_map(*items)


def lookup(col: Column, mapping: Mapping) -> Column:
    """Mapped value, or null for an unknown key."""
    return F.try_element_at(lit_map(mapping), col)


def lookup_or_keep(col: Column, mapping: Mapping) -> Column:
    """Mapped value; unknown text passes through unchanged."""
    return F.coalesce(lookup(col, mapping), col)


def normalize_state(col: Column) -> Column:
    return lookup_or_keep(col, presets.STATE_ALIASES)


def state_region(col: Column) -> Column:
    return lookup_or_keep(col, presets.STATE_REGIONS)


def size_band_code(col: Column) -> Column:
    return lookup(col, presets.SIZE_BAND_CODES).cast("int")


def merge_persona(col: Column) -> Column:
    return lookup_or_keep(col, presets.PERSONA_ALIASES)


def persona_code(col: Column) -> Column:
    return lookup(merge_persona(col), presets.PERSONA_CODES).cast("int")


def packed_text(col: Column) -> Column:
    """Packed day text with surrounding white space and one trailing '.0' removed."""
    return F.regexp_replace(F.regexp_replace(col, r"^\s+|\s+$", ""), r"\.0$", "")


def parse_packed_date(col: Column) -> Column:
    """Text ``YYYYMMDD`` (optionally ``YYYYMMDD.0``, padded with white space) to a date; else null."""
    text = packed_text(col)
    return F.when(text.rlike("^[0-9]{8}$"), F.try_to_date(text, "yyyyMMdd"))


def packed_date_status(col: Column) -> Column:
    """'ok', 'unknown' (the text is '0'), 'null' or 'invalid'."""
    text = packed_text(col)
    return (
        F.when(col.isNull(), F.lit("null"))
        .when(text == "0", F.lit("unknown"))
        .when(parse_packed_date(col).isNotNull(), F.lit("ok"))
        .otherwise(F.lit("invalid"))
    )


def year_month_label(col: Column) -> Column:
    """Unpadded year-month label such as '2012-2'."""
    return F.date_format(col, "yyyy-M")


def month_ordinal(col: Column) -> Column:
    """Months since February 2012 (0); no upper limit, earlier months are negative."""
    return ((F.year(col) - presets.ORDINAL_ORIGIN_YEAR) * 12 + F.month(col) - presets.ORDINAL_ORIGIN_MONTH).cast("int")


def month_start(col: Column) -> Column:
    return F.trunc(col, "month")


def add_month_ends(col: Column, months: int | Column) -> Column:
    """Month end ``months`` after the month of ``col`` (never drifts to the 30th)."""
    return F.last_day(F.add_months(month_start(col), months))
