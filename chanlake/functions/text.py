"""Text expressions: line splitting, tokens and normal forms for matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space: ASCII blanks and controls, next line, no-break space,
# ogham space, the U+2000-U+200A spaces, line and paragraph separators,
# narrow no-break, medium mathematical and ideographic space.
WHITE_SPACE = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

# A token is a maximal run of Unicode letters, marks and digits.
TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def lines(text: Column) -> Column:
    """Split text into lines at line feeds; a carriage return before a feed is dropped."""
    return F.split(F.regexp_replace(text, "\r\n", "\n"), "\n", -1)


def tokens(text: Column) -> Column:
    """The tokens of lower-cased text, in order."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def normal_form(text: Column) -> Column:
    """Lower-case, collapse every white-space run to one space, drop zero-width spaces, trim."""
    t = F.regexp_replace(F.lower(text), WHITE_SPACE + "+", " ")
    t = F.regexp_replace(t, r"\u200B", "")
    return F.trim(t)
