"""Text predicates with Python's notion of white space."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 characters Python's str.strip() removes: ASCII tab, line feed,
# vertical tab, form feed, carriage return, the file/group/record/unit
# separators U+001C..U+001F, space, U+0085, no-break space U+00A0, U+1680,
# U+2000..U+200A, U+2028, U+2029, U+202F, U+205F and ideographic space U+3000.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def is_blank(col: Column | str) -> Column:
    """True when the text is empty after stripping white space; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    # Nearly every text starts with a visible ASCII character, which is far cheaper to see than to trim.
    visible = (c >= F.lit("!")) & (c < F.lit("\x7f"))
    return F.when(visible, F.lit(False)).otherwise(F.btrim(c, F.lit(WHITESPACE)) == F.lit(""))
