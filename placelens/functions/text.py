"""Text, address and hours expressions.

White space means what Python's ``str.strip`` removes: the Unicode
White_Space property plus the four ASCII separators 0x1C-0x1F.  Spark's
``trim`` only removes ASCII spaces, so these helpers use a regular
expression instead.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

WS_CLASS = r"[\p{IsWhite_Space}\x1c-\x1f]"
_STRIP_PATTERN = rf"^{WS_CLASS}+|{WS_CLASS}+$"

# Opening-status text that marks a closed place (compared lower-cased).
CLOSED_MARKER = "permanently closed"

# Weekday names accepted as hours keys, Monday first.
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove Unicode white space from both ends; NULL stays NULL."""
    return F.regexp_replace(_col(c), _STRIP_PATTERN, "")


def is_blank(c) -> Column:
    """True for NULL and for text that is empty after stripping."""
    return F.coalesce(strip_ws(c) == "", F.lit(True))


def clean_review_text(c) -> Column:
    """Review text as stored: NULL becomes '', NUL and CR are deleted, LF and
    TAB become one space each, then white space is stripped from both ends.
    Inner runs of spaces are kept."""
    return strip_ws(F.translate(F.coalesce(_col(c), F.lit("")), "\n\t\x00\r", "  "))


def extract_zip(address) -> Column:
    """The last five characters of the stripped address when all are digits,
    else NULL.  ZIP+4 codes and a trailing country give NULL."""
    tail = F.substring(strip_ws(address), -5, 5)
    return F.when(tail.rlike(r"^[0-9]{5}$"), tail)


def extract_city(address, state: str = "WA") -> Column:
    """City from an address such as ``1 Pier St, Seattle, WA 98101``.

    Takes the leftmost run of non-comma characters followed by a comma, the
    state code and a number; strips it; when it still holds a digit (a street
    part glued to the city), keeps only its last word.
    """
    pattern = r"([^,]+),\s*" + re.escape(state) + r"\s*\d"
    run = strip_ws(F.regexp_extract(_col(address), pattern, 1))
    found = F.when(F.regexp_extract(_col(address), pattern, 0) != "", run)
    last_word = F.element_at(F.split(found, r"\s+"), -1)
    return F.when(found.rlike(r"\d"), last_word).otherwise(found)


def encode_hours(hours) -> Column:
    """Opening hours ``[[day, range], ...]`` as a JSON object text.

    Both parts are stripped; items whose length is not 2 or that hold a NULL
    part are skipped; for a repeated day the last item wins.  NULL or an
    empty list gives NULL, and a list without any valid pair gives ``{}``.
    """
    h = _col(hours)
    valid = F.filter(h, lambda x: (F.size(x) == 2)
                     & F.try_element_at(x, F.lit(1)).isNotNull()
                     & F.try_element_at(x, F.lit(2)).isNotNull())
    pairs = F.transform(valid, lambda x: F.struct(
        strip_ws(F.try_element_at(x, F.lit(1))).alias("day"),
        strip_ws(F.try_element_at(x, F.lit(2))).alias("range")))
    last_wins = F.filter(pairs, lambda p, i: ~F.exists(
        F.slice(pairs, i + 2, F.greatest(F.size(pairs) - i - 1, F.lit(0))),
        lambda q: q["day"] == p["day"]))
    return F.when(h.isNull() | (F.size(h) == 0), F.lit(None).cast("string")) \
        .otherwise(F.to_json(F.map_from_entries(last_wins)))


def review_id(gmap_id="gmap_id", user_id="user_id", time="time") -> Column:
    """Lower-case hex MD5 of place key, reviewer key and the raw millisecond
    time, joined by '_'."""
    return F.md5(F.concat_ws("_", _col(gmap_id), _col(user_id), _col(time).cast("string")))


def escape_like(text: str) -> str:
    """Escape LIKE wildcards so that the text matches literally."""
    return text.replace("\\", "\\\\").replace("%", "\\%").replace("_", "\\_")


def contains_ci(c, text: str) -> Column:
    """Literal, case-insensitive substring test (no wildcards)."""
    return _col(c).ilike("%" + escape_like(text) + "%")


def word_list(c) -> Column:
    """Maximal runs of Unicode letters and digits, case-folded."""
    return F.regexp_extract_all(F.lower(_col(c)), F.lit(r"[\p{L}\p{N}]+"), 0)
