"""DuckDB SQL fragments stating the text and number rules in plain SQL.

They let the reference SQL of each query, kept beside its code, spell out
the same rules as the Spark expressions in ``functions.text``.
"""

from __future__ import annotations

from biblioscope.functions.text import _decimal_digits

WS = r"[\t-\r\x{1C}-\x{1F}\x{85}\p{Z}]"


def q(s: str) -> str:
    """A SQL string literal."""
    return "'" + s.replace("'", "''") + "'"


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def collapse(x: str) -> str:
    return strip(f"regexp_replace({x}, '{WS}+', ' ', 'g')")


def int_text(x: str) -> str:
    src, dst = _decimal_digits()
    return f"translate({strip(x)}, {q(src)}, {q(dst)})"


def is_int(x: str) -> str:
    return f"regexp_full_match({int_text(x)}, '[+-]?[0-9]+(_[0-9]+)*')"


def int_value(x: str, typ: str = "BIGINT") -> str:
    return f"(CASE WHEN {is_int(x)} THEN TRY_CAST(replace({int_text(x)}, '_', '') AS {typ}) END)"


def blank(x: str) -> str:
    return f"({x} IS NULL OR {x} = '')"


BASE = "(SELECT * FROM publications WHERE year IS NOT NULL AND country IS NOT NULL)"
