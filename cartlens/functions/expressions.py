"""Column expressions shared by the operators.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartlens.config import SIZE_CLASSES


def col_or(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def organic_flag(name) -> Column:
    """1 when the lower-cased name contains ``organic`` anywhere, else 0.

    Word boundaries do not matter: ``Inorganic`` and ``organically`` count.
    """
    return F.lower(col_or(name)).contains("organic").cast("int")


def size_category(size, classes: Sequence = SIZE_CLASSES) -> Column:
    """Size class of a line count; bins are closed on the right, ``(lo, hi]``.

    NULL for a NULL count and for counts outside every bin.
    """
    size = col_or(size)
    expr = None
    for name, lo, hi in classes:
        cond = (size > F.lit(lo)) & (size <= F.lit(hi))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(None).cast("string"))


def safe_ratio(num, den) -> Column:
    """``num / den`` as a double, NULL when the denominator is 0 or NULL."""
    num, den = col_or(num), col_or(den)
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def is_missing(c) -> Column:
    """True for NULL, and for NaN in a floating column."""
    c = col_or(c)
    return c.isNull() | F.isnan(c)


def argmax_label(scores: Sequence[Column], labels: Sequence[int]) -> Column:
    """The label of the highest score; ties go to the earliest label listed."""
    top = F.greatest(*scores) if len(scores) > 1 else scores[0]
    expr = None
    for score, label in zip(scores, labels):
        cond = score == top
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.cast("int")


def percent_text(share) -> Column:
    """``100 x share`` printed with one decimal and a percent sign.

    ``format_number`` rounds the exact binary value half-to-even, the same as
    correct decimal rounding of the double; ``format_string`` would round
    half-up on the decimal expansion instead.
    """
    return F.concat(F.format_number(col_or(share) * F.lit(100.0), 1), F.lit("%"))
