"""Text-cleaning column expressions shared by every order feed.

All functions return Spark ``Column`` expressions, so they run inside
whole-stage code generation on the executors; nothing here is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Raw values that order exports use for "no value"; compared exactly, as a
# CSV reader with default NA handling would.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "nan", "null", "NULL", "None")

# White space in the Unicode sense (the White_Space property: tabs, line
# breaks, spaces, no-break spaces, the typographic spaces U+2000-U+200A, ...),
# plus the separators U+001C-U+001F, which str.strip also removes.
WHITE_SPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
               "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
               "\u2028\u2029\u202f\u205f\u3000")

# A comma with a digit before it and exactly three digits after it, those
# digits followed by a non-word character or the end of the text: the
# thousands separator of "1,299" or "1,250,000".
THOUSANDS_COMMA = r"(?U)(?<=\d),(?=\d{3}\b)"


def strip_outer_space(c: Column) -> Column:
    """Remove leading and trailing Unicode white space (``trim`` only removes the space character)."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def is_missing(c: Column) -> Column:
    """True when a raw text value stands for "no value" (null, empty or an NA token)."""
    return c.isNull() | c.isin(*MISSING_TOKENS)


def present(c: Column) -> Column:
    """The raw text, or null when it is missing."""
    return F.when(~is_missing(c), c)


def repair_thousands(c: Column) -> Column:
    """Delete thousands-separator commas, all matches at once on the original text.

    Texts without a comma skip the regular expression.
    """
    return F.when(F.instr(c, ",") > 0, F.regexp_replace(c, THOUSANDS_COMMA, "")).otherwise(c)


def normalize_product(c: Column) -> Column:
    """Canonical product name: lower case without outer white space; missing gives 'nan'.

    Inner spacing and spelling are kept, so 'web cam' and 'webcam' stay apart.
    """
    return F.when(is_missing(c), F.lit("nan")).otherwise(strip_outer_space(F.lower(c)))
