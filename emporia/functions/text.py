"""Text cleaning expressions, all JVM-side (no Python per row)."""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _accent_table() -> tuple[str, str]:
    """Precomposed letters and the base letter their canonical decomposition starts with.

    Built by rule from Unicode data: a character maps to its base when its NFD
    form is one base character followed only by combining marks.  Marks that
    are already separate are removed by a regex afterwards, so together this
    equals "decompose, drop combining marks" in every script.
    """
    src, dst = [], []
    for ch in map(chr, range(0x00C0, 0xD800)):
        nfd = unicodedata.normalize("NFD", ch)
        if len(nfd) > 1 and all(unicodedata.category(c)[0] == "M" for c in nfd[1:]):
            src.append(ch)
            dst.append(nfd[0])
    return "".join(src), "".join(dst)


_ACCENTED, _BASE = _accent_table()


def strip_accents(col: Column) -> Column:
    """Remove diacritics: decompose precomposed letters and drop combining marks."""
    return F.regexp_replace(F.translate(col, _ACCENTED, _BASE), r"\p{M}+", "")


def collapse_spaces(col: Column) -> Column:
    """Collapse every run of Unicode white space (no-break spaces too) to one space and trim."""
    return F.trim(F.regexp_replace(col, r"(?U)\s+", " "))


def clean_place(col: Column) -> Column:
    """Normalize a city name: no accents, lower case, single spaces, no ' - ' suffix."""
    base = collapse_spaces(F.lower(strip_accents(col)))
    return F.trim(F.regexp_replace(base, r" - .*$", ""))


def clean_state(col: Column) -> Column:
    """State code: trimmed and upper-cased."""
    return F.upper(F.trim(col))


def normalize_event_type(col: Column) -> Column:
    """Tracker event type: trimmed, lower-cased, hyphens become underscores."""
    return F.translate(F.lower(F.trim(col)), "-", "_")


def blank_to_null(col: Column) -> Column:
    """Empty text becomes null."""
    return F.when(col == "", F.lit(None).cast("string")).otherwise(col)


def review_text(col: Column) -> Column:
    """Review text: '<br />' to a space, white space collapsed, empty to null."""
    return blank_to_null(collapse_spaces(F.regexp_replace(col, "<br />", " ")))


def is_five_digits(col: Column) -> Column:
    return col.rlike(r"^[0-9]{5}$")


# Characters the bronze loader replaces in column names: , ; { } ( ) = space tab newline.
_NAME_JUNK = re.compile(r"[,;{}()\n\t= ]+")


def sanitize_name(name: str) -> str:
    """Clean one column name for a table: junk runs to '_', outer '_' stripped."""
    cleaned = _NAME_JUNK.sub("_", name).strip("_")
    return cleaned or "unnamed_column"


def sanitize_names(names: list[str]) -> list[str]:
    """Clean all names; names equal ignoring case after cleaning get _2, _3 in order."""
    out: list[str] = []
    seen: set[str] = set()
    for name in names:
        base = sanitize_name(name)
        candidate, n = base, 1
        while candidate.lower() in seen:
            n += 1
            candidate = f"{base}_{n}"
        seen.add(candidate.lower())
        out.append(candidate)
    return out
