"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chartlake import schemas

# A counter is an optional sign and decimal digits, with surrounding white space.
COUNTER_PATTERN = r"^\s*[+-]?[0-9]+\s*$"
# ISO-8601 UTC instant: yyyy-MM-ddTHH:mm:ss, optional fraction, final Z.
ISO_UTC_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z\z"
# Calendar date text.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# A video id: 11 characters of A-Z, a-z, 0-9, - or _.
VIDEO_ID_PATTERN = r"^[A-Za-z0-9_-]{11}\z"
# ISO-8601 duration P[nD]T[nH][nM][nS], or P0D.
DURATION_PATTERN = r"^P(?:([0-9]+)D)?T(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+)S)?\z"
# A JSON text whose first token opens an object.
OBJECT_START_PATTERN = r"^\s*\{"
# Raw file path: {root}/{REGION}/{YYYY-MM-DD}.json
SNAPSHOT_PATH_PATTERN = r"^(.*)/([^/]+)/([^/]+)\.json$"
# Hashtag: '#' then Unicode letters, marks, decimal digits or underscores, maximal.
HASHTAG_PATTERN = r"#[\p{L}\p{M}\p{Nd}_]+"

ISO_SAVED_AT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_counter(text: str | Column) -> Column:
    """Read counter text as a signed 64-bit integer, else null.

    White space around the digits is allowed; ``12.7``, ``1,000``, ``n/a``, the
    empty string and values outside the 64-bit range give null.
    """
    t = col(text)
    return F.when(t.rlike(COUNTER_PATTERN), t.try_cast("bigint"))


def normalize_region(region: str | Column) -> Column:
    """Upper-case the region as the collector typed it; null means the default region."""
    return F.upper(F.coalesce(col(region), F.lit(schemas.DEFAULT_REGION)))


def is_iso_utc(text: str | Column) -> Column:
    return F.coalesce(col(text).rlike(ISO_UTC_PATTERN), F.lit(False))


def utc_date_of_iso(text: str | Column) -> Column:
    """The UTC calendar date of an ISO instant ending in Z; null for other text."""
    t = col(text)
    return F.when(is_iso_utc(t), F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd"))


def calendar_date(text: str | Column) -> Column:
    """A ``yyyy-MM-dd`` snapshot date as DATE; null when it is not a valid date."""
    t = col(text)
    return F.when(t.rlike(DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))


def json_object(text: str | Column) -> Column:
    """Parse text holding one complete JSON object into a VARIANT; null for anything else.

    ``try_parse_json`` stops at the end of the first value, so text after it would go unseen.  The text is
    therefore parsed as the first element of an array whose second is the text's own hash: only one complete
    value leaves the hash in second place.  Of repeated keys the last counts (see ``session.prepare``).
    """
    t = col(text)
    seal = F.sha2(t, 256)
    sealed = F.when(t.rlike(OBJECT_START_PATTERN), F.try_parse_json(F.concat(F.lit("["), t, F.lit(',"'), seal, F.lit('"]'))))
    whole = F.transform(
        F.array(sealed),
        lambda v: F.when(F.try_variant_get(v, "$[1]", "string") == seal, F.try_variant_get(v, "$[0]", "variant")),
    )
    return F.get(whole, F.lit(0))


def variant_text(v: str | Column, path: str) -> Column:
    """A leaf of a VARIANT object as text; null when absent or not castable."""
    return F.try_variant_get(col(v), path, "string")


def variant_array(v: str | Column, path: str) -> Column:
    """A VARIANT array field as ARRAY<VARIANT>; null when absent, null or not an array."""
    return F.try_variant_get(col(v), path, "array<variant>")


def duration_seconds(text: str | Column) -> Column:
    """Seconds of an ISO-8601 duration P[nD]T[nH][nM][nS] or P0D; null otherwise."""
    t = col(text)

    def part(i: int) -> Column:
        return F.coalesce(F.regexp_extract(t, DURATION_PATTERN, i).try_cast("bigint"), F.lit(0))

    total = part(1) * 86400 + part(2) * 3600 + part(3) * 60 + part(4)
    return F.when(t == F.lit("P0D"), F.lit(0).cast("bigint")).when(t.rlike(DURATION_PATTERN), total)


def iso_saved_at(ts: str | Column) -> Column:
    """A timestamp as ``yyyy-MM-ddTHH:mm:ss.ffffff+00:00`` (UTC session)."""
    return F.date_format(col(ts), ISO_SAVED_AT_FORMAT)
