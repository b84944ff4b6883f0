"""Column expressions shared by the metric families.

Every helper returns a built-in Spark ``Column`` so that the plans stay inside
whole-stage code generation; nothing here evaluates Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The one textual time layout the raw exports use for a valid value.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Exact decimal for score texts where the mean must be exact.
SCORE_DECIMAL = "decimal(30,12)"
_NUMBER = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_WHITE = " \t\n\r\f\v"

# Order statuses the snapshot family treats as a real sale ("booked").
BOOKED_STATUSES = ("delivered", "shipped", "invoiced", "processing", "approved")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_time(c: str | Column) -> Column:
    """Raw time text -> timestamp; bad, empty or placeholder text becomes NULL.

    Surrounding white space of any kind is ignored; what is left must have the
    layout's exact digits. The wall-clock value is kept as written (parsed in the
    session time zone and shown back in it).
    """
    text = F.btrim(col(c).cast("string"), F.lit(_WHITE))
    exact = text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z")
    return F.when(exact, F.try_to_timestamp(text, F.lit(TIME_FORMAT)))


def day_of(c: str | Column) -> Column:
    """Calendar date of a timestamp (NULL stays NULL)."""
    return F.to_date(col(c))


def lenient_score(c: str | Column) -> Column:
    """Score text read as a number after trimming white space; NULL if it is not one.

    ``'5.0'`` reads as 5 and ``' 4'`` as 4; ``'n/a'``, empty text and NULL give
    NULL. No range check is applied.
    """
    text = F.btrim(col(c).cast("string"), F.lit(_WHITE))
    return F.when(text.rlike(_NUMBER), text.try_cast("double"))


def exact_score(c: str | Column) -> Column:
    """As :func:`lenient_score`, as an exact decimal for means that are rounded exactly.

    A number that the decimal can't hold in full stops the job with a message,
    so that no score is dropped or rounded without notice.
    """
    text = F.btrim(col(c).cast("string"), F.lit(_WHITE))
    exact = text.try_cast(SCORE_DECIMAL)
    held = exact.isNotNull() & (exact.cast("double") == text.try_cast("double"))
    too_long = F.raise_error(F.concat(F.lit(f"this score doesn't fit {SCORE_DECIMAL}: "), text))
    return F.when(text.rlike(_NUMBER), F.when(held, exact).otherwise(too_long.cast(SCORE_DECIMAL)))


def strict_score(c: str | Column) -> Column:
    """Score text made only of digits and dots, read as a number; else NULL.

    Unlike :func:`lenient_score`, padded text such as ``' 4'`` does not count.
    ``\\A`` and ``\\z`` anchor the whole text, so a trailing newline fails too.
    """
    text = col(c).cast("string")
    return F.when(text.rlike(r"\A[0-9.]+\z"), text.try_cast("double"))


def ratio_or_zero(n: str | Column, d: str | Column) -> Column:
    """``n / d`` as a double, 0 when ``d`` is 0 (NULL when either is NULL)."""
    n, d = col(n), col(d)
    return F.when(d == 0, F.lit(0.0)).otherwise(
        F.try_divide(n.cast("double"), d.cast("double"))
    )


def ratio_or_null(n: str | Column, d: str | Column) -> Column:
    """``n / d`` as a double, NULL when ``d`` is 0 or either side is NULL."""
    return F.try_divide(col(n).cast("double"), col(d).cast("double"))


def days_late(delivered: str | Column, estimated: str | Column) -> Column:
    """Whole days between the delivery date and the estimated date, floored at 0.

    NULL when either time is NULL.
    """
    return F.greatest(F.lit(0), F.datediff(day_of(delivered), day_of(estimated)))


def round_half_up(c: Column, places: int, precision: int = 18) -> Column:
    """Round a decimal halves away from zero and fix the result type."""
    return F.round(c, places).cast(f"decimal({precision},{places})")


def exact_ratio(
    n: Column,
    d: Column,
    places: int,
    precision: int = 18,
    num_type: str = "decimal(20,0)",
) -> Column:
    """``n / d`` computed in decimals and rounded halves away from zero.

    NULL when ``d`` is 0. ``num_type`` should be as narrow as the numerator
    allows: Spark gives a decimal quotient fewer fraction digits the wider its
    inputs are, and at least 12 are needed for the rounding to be exact for
    any realistic divisor (a count per day).
    """
    num = n.cast(num_type)
    den = d.cast("decimal(20,0)")
    q = F.when(den != 0, num / den)
    return round_half_up(q, places, precision)


def geokey(zip_prefix: str | Column, city: str | Column, state: str | Column) -> Column:
    """Stable 32-character hex key of a (zip prefix, city, state) triple.

    Each field is written as ``<length>:<text>``, or ``~`` when NULL, and the
    three are joined with ``,``. The length prefix makes the encoding
    one-to-one, so equal triples share a key, different triples (NULL versus
    empty text included) get different texts to hash, and nothing is trimmed or
    case-folded. The key is the MD5 of that text.
    """

    def field(c: str | Column) -> Column:
        c = col(c)
        return F.when(c.isNull(), F.lit("~")).otherwise(
            F.concat(F.length(c).cast("string"), F.lit(":"), c)
        )

    return F.md5(F.concat_ws(",", field(zip_prefix), field(city), field(state)))
