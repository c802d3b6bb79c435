"""Parse numbers and years from CSV text as JVM column expressions.

Text is trimmed of ASCII spaces, tabs and line breaks. A measure parses when
the rest is a plain decimal or exponent number, ``NaN`` or ``Infinity``;
anything else (``n/a``, ``-``, thousands separators, a no-break space) gives
NULL. A year parses only from integer text. Bad text never fails a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TRIM_CHARS = " \t\n\r"
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
SPECIAL_PATTERN = r"^([+-]?Infinity|NaN)$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c) -> Column:
    """Text with ASCII spaces, tabs and line breaks removed at both ends."""
    return F.btrim(_col(c), F.lit(TRIM_CHARS))


def parse_measure(c) -> Column:
    """Double denoted by the text, NaN and infinities included; else NULL."""
    t = trimmed(c)
    return F.when(t.rlike(NUMBER_PATTERN) | t.rlike(SPECIAL_PATTERN), t.try_cast("double"))


def parse_year(c) -> Column:
    """Integer denoted by the text; ``2020.0`` or ``FY2020`` give NULL."""
    t = trimmed(c)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))


def finite_or_null(c) -> Column:
    """The value, or NULL where it is NaN or infinite."""
    x = _col(c)
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def parse_finite(c) -> Column:
    """Parsed measure with NaN and infinities set to NULL."""
    return finite_or_null(parse_measure(c))


def unparsed(c) -> Column:
    """True where non-NULL text does not parse as a measure."""
    return _col(c).isNotNull() & parse_measure(c).isNull()
