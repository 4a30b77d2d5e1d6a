"""Column expressions for text cleaning, number parsing and hashing.

All helpers return native Spark expressions, so they stay inside whole-stage
code generation.  They reproduce the value rules of a Python ingest:

* white space is the Unicode set that ``str.split()``/``str.strip()`` use
  (tab to carriage return, U+001C to U+001F, U+0085 and the Z categories),
  which Spark's ``trim`` and ``\\s`` do not cover;
* integers are read the way ``int(text)`` reads them: surrounding white
  space, an optional sign, decimal digits of any script and single
  underscores between digits.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode white-space class, as a Java regex character class.
WS = r"[\t-\r\x{1C}-\x{1F}\x{85}\p{Z}]"
# The same set as characters, derived by rule from the character database.
WS_CHARS = "".join(chr(cp) for cp in range(sys.maxunicode + 1) if chr(cp).isspace())


def strip(c: Column) -> Column:
    """Remove Unicode white space at both ends (``str.strip``).

    ``trim`` with an explicit character set only looks at the two ends, so it
    costs nothing on long texts, unlike an anchored regular expression.
    """
    return F.trim(c, F.lit(WS_CHARS))


def collapse(c: Column) -> Column:
    """Collapse white-space runs to one space and strip the ends."""
    return strip(F.regexp_replace(c, f"{WS}+", " "))


def blank(c: Column) -> Column:
    """Python falsiness for an optional string: null or ''."""
    return c.isNull() | (c == "")


@lru_cache(maxsize=1)
def _decimal_digits() -> tuple[str, str]:
    """Every Unicode decimal digit (category Nd) and its ASCII value.

    Built from the character database by rule rather than listed, so the
    translation covers every script that ``int()`` accepts.
    """
    src, dst = [], []
    for cp in range(0x80, sys.maxunicode + 1):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.decimal(ch)))
    return "".join(src), "".join(dst)


def ascii_digits(c: Column) -> Column:
    """Map decimal digits of any script to ASCII digits."""
    src, dst = _decimal_digits()
    return F.translate(c, src, dst)


_INT_SHAPE = r"\A[+-]?[0-9]+(_[0-9]+)*\z"


def int_text(c: Column) -> Column:
    """The stripped text with ASCII digits, as ``int()`` would see it."""
    return ascii_digits(strip(c))


def is_int_text(c: Column) -> Column:
    """True when ``int(c)`` would succeed (c not null)."""
    return int_text(c).rlike(_INT_SHAPE)


def parse_long(c: Column) -> Column:
    """``int(c)`` as a bigint; null when unparsable or beyond 64 bits."""
    t = int_text(c)
    return F.when(t.rlike(_INT_SHAPE), F.regexp_replace(t, "_", "").try_cast("bigint"))


def parse_int(c: Column) -> Column:
    """``int(c)`` as an int; null when unparsable or out of int range."""
    t = int_text(c)
    return F.when(t.rlike(_INT_SHAPE), F.regexp_replace(t, "_", "").try_cast("int"))


_FLOAT_SHAPE = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def parse_double(c: Column) -> Column:
    """A trimmed decimal number as a double, else null."""
    t = int_text(c)
    return F.when(t.rlike(_FLOAT_SHAPE), t.try_cast("double"))


def md5_local_id(title: Column) -> Column:
    """Decimal value of the first 15 hex digits of md5(title)."""
    return F.conv(F.substring(F.md5(title), 1, 15), 16, 10)


def unit_draw(seed: int, column: str, key: Column) -> Column:
    """A repeatable number in [0, 1) from md5('<seed>:<column>:<key>').

    The first 8 hex digits of the digest, read as an unsigned integer and
    divided by 2^32.  It depends only on the key, never on partitioning.
    """
    return whole_draw(seed, column, key) / F.lit(4294967296.0)


def whole_draw(seed: int, column: str, key: Column) -> Column:
    """The same draw as a whole number below 2^32."""
    text = F.concat(F.lit(f"{seed}:{column}:"), F.coalesce(key, F.lit("")))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
