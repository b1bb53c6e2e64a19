"""Price and stock-status readers for one message line.

Both are single regular-expression extractions evaluated by the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number: digits with optional ",ddd" groups and a one- or two-digit fraction,
# not glued to a preceding letter or digit and not continued by a digit.
_NUMBER = r"(?<![\p{L}\p{N}])(\d+(?:,\d{3})*(?:\.\d{1,2})?)(?![\d])"
_BLANKS = r"[\s\u00A0]*"
# Currency words after a number: birr, etb or the Amharic word for birr.
_AFTER = r"(?:birr|etb|ብር)(?!\p{L})"
# Currency words before a number: etb or birr.
_BEFORE = r"(?<!\p{L})(?:etb|birr)"

PRICE_AFTER_PATTERN = "(?iu)" + _NUMBER + _BLANKS + _AFTER
PRICE_BEFORE_PATTERN = "(?iu)" + _BEFORE + _BLANKS + _NUMBER

# Tokens that are a currency word and nothing else.
CURRENCY_TOKEN = "^(?:birr|etb|ብር)$"


def line_price(line: Column) -> Column:
    """The advertised price on a line as DECIMAL(18,2), NULL without one.

    The first number followed by a currency word wins; failing that, the first
    number preceded by one.  '500mg' is a strength, not a price.
    """
    after = F.regexp_extract(line, PRICE_AFTER_PATTERN, 1)
    before = F.regexp_extract(line, PRICE_BEFORE_PATTERN, 1)
    text = F.when(after != "", after).when(before != "", before)
    return F.regexp_replace(text, ",", "").try_cast("decimal(18,2)")


# Stock phrases, matched on word boundaries in lower-cased text; the
# out-of-stock phrases are tested first.
OUT_OF_STOCK_PHRASES = ["out of stock", "sold out", "not available", "unavailable"]
IN_STOCK_PHRASES = ["in stock", "available"]


def _phrase_pattern(phrases: list[str]) -> str:
    alts = "|".join(phrases)
    return r"(?<![\p{L}\p{M}\p{N}])(?:" + alts + r")(?![\p{L}\p{M}\p{N}])"


def line_status(line: Column) -> Column:
    """'out_of_stock', 'in_stock' or NULL for a line, ignoring case."""
    low = F.lower(line)
    return (F.when(low.rlike(_phrase_pattern(OUT_OF_STOCK_PHRASES)), F.lit("out_of_stock"))
            .when(low.rlike(_phrase_pattern(IN_STOCK_PHRASES)), F.lit("in_stock")))
