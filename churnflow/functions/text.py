"""Text helpers for payloads and landing-file lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace plus the information separators U+001C..U+001F, the set Python's str.strip() removes.
_WS = r"[\s\x{1c}-\x{1f}\p{Z}\x{85}]"
_LEAD_RE = rf"(?U)\A{_WS}+"
_BLANK_RE = rf"(?U)\A{_WS}*\z"

BOM = "﻿"


def strip_ws(c: Column) -> Column:
    """Remove all leading and trailing Unicode whitespace; a byte-order mark is not whitespace.

    Both ends are anchored matches (the tail one on the reversed text), so the cost is linear in
    the text and does not rescan inner whitespace runs."""
    lead = F.regexp_replace(c, _LEAD_RE, "")
    return F.reverse(F.regexp_replace(F.reverse(lead), _LEAD_RE, ""))


def drop_trailing_comma(c: Column) -> Column:
    """Remove one final comma, if the text ends in one."""
    return F.regexp_replace(c, r",\z", "")


def lenient_clean(c: Column) -> Column:
    """strip_ws, then one trailing comma removed."""
    return drop_trailing_comma(strip_ws(c))


def decode_utf8(b: Column) -> Column:
    """Binary payload as text. Invalid bytes are kept as they are; see is_utf8 and repair_utf8."""
    return b.cast("string")


def is_utf8(b: Column) -> Column:
    """True when the bytes are valid UTF-8."""
    return F.is_valid_utf8(b.cast("string"))


def repair_utf8(b: Column) -> Column:
    """Bytes decoded as UTF-8 with every invalid sequence replaced by U+FFFD."""
    return F.make_valid_utf8(b.cast("string"))


def is_blank(c: Column) -> Column:
    """Null, empty or only whitespace (stops at the first other character)."""
    return c.isNull() | c.rlike(_BLANK_RE)
