"""Text cleanup expressions."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed around instrument types and symbols.
WHITESPACE = " \t\r\n"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing spaces, tabs, carriage returns and line feeds."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def ban_symbol(line: Column | str) -> Column:
    """Symbol of one ban-list entry.

    The text after the line's last comma (the whole line when it has none),
    then its last whitespace-separated token. Entries look like ``1,SYM``,
    ``1 SYM`` or ``1,  SYM\\r``. Blank results are NULL.
    """
    after_comma = F.substring_index(_col(line), ",", -1)
    token = F.regexp_extract(after_comma, r"(\S+)\s*$", 1)
    return F.nullif(token, F.lit(""))


def _accent_table() -> tuple[str, str]:
    """Translation strings mapping accented letters of all scripts to their base letter.

    Built by rule from the Unicode decompositions: a letter followed by
    nothing but marks. Hangul syllables decompose into letters instead.
    """
    src, dst = [], []
    for cp in range(0x00C0, 0x10000):
        base, *marks = unicodedata.normalize("NFD", chr(cp))
        if marks and all(unicodedata.category(mark) == "Mn" for mark in marks):
            src.append(chr(cp))
            dst.append(base)
    return "".join(src), "".join(dst)


_ACCENTED, _BASE = _accent_table()


def fold_symbol(c: Column | str, strip: bool = True) -> Column:
    """Comparison key of a symbol: accents removed, lower-cased and (by default) stripped.

    Two symbols with the same key collide under a case- and
    accent-insensitive unique key.
    """
    c = strip_ws(c) if strip else _col(c)
    # Accents may also follow their letter as characters of their own.
    return F.lower(F.regexp_replace(F.translate(c, _ACCENTED, _BASE), r"\p{Mn}", ""))
