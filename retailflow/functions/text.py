"""Text cleaning expressions.

Cleaning a text value strips Unicode whitespace from both ends and turns the
sentinel strings a careless export leaves behind into NULL.  Both are single
JVM expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 code points Python's str.strip() treats as whitespace:
# U+0009-U+000D, U+001C-U+001F, U+0020, U+0085, U+00A0, U+1680,
# U+2000-U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WHITESPACE = (
    "\u0009\u000a\u000b\u000c\u000d"
    "\u001c\u001d\u001e\u001f"
    "\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Values that mean "missing" once stripped: the text forms of a float NaN and
# of Python's None, and the empty string.  'NaN' and 'null' are kept.
NULL_SENTINELS = ("nan", "None", "")


def strip_whitespace(column: Column) -> Column:
    """Remove the 29 whitespace code points from both ends; NULL stays NULL."""
    return F.btrim(column, F.lit(WHITESPACE))


def clean_text(column: Column, sentinels: tuple[str, ...] = NULL_SENTINELS) -> Column:
    """Strip whitespace, then turn an exact sentinel value into NULL."""
    stripped = strip_whitespace(column)
    return F.when(~stripped.isin(*sentinels), stripped)


def normalize_column_name(name: str) -> str:
    """Lower-case, strip surrounding whitespace, then turn each space into '_'."""
    return name.lower().strip().replace(" ", "_")
