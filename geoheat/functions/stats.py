"""Statistical Column expressions that Spark lacks: erfc and normal p-values.

Both are built from arithmetic and ``aggregate`` over a fixed-length sequence,
so they stay in the JVM and cost a bounded amount of work per row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_SERIES_TERMS = 80
_FRACTION_TERMS = 150


def erfc(x: Column) -> Column:
    """Complementary error function for ``x >= 0`` (NULL for NULL).

    Below 2 it uses ``erf(x) = 2/sqrt(pi) * exp(-x^2) * sum 2^k x^(2k+1) / (2k+1)!!``,
    whose terms are all positive, so nothing cancels; from 2 upwards it uses the
    continued fraction ``erfc(x) = exp(-x^2)/sqrt(pi) / (x + 1/2 / (x + 1 / (x + 3/2 / ...)))``
    evaluated from the tail, which is accurate to double precision there.
    """
    x2 = x * x
    # term_k = 2^k x^(2k+1) / (2k+1)!!, so term_{k+1} = term_k * 2 x^2 / (2k + 3)
    series = F.aggregate(
        F.sequence(F.lit(0), F.lit(_SERIES_TERMS - 1)),
        F.struct(x.alias("term"), x.alias("total")),
        lambda acc, k: F.struct(
            (acc["term"] * 2 * x2 / (k * 2 + 3)).alias("term"),
            (acc["total"] + acc["term"] * 2 * x2 / (k * 2 + 3)).alias("total"),
        ),
        lambda acc: acc["total"],
    )
    erf_small = F.lit(2.0 / math.sqrt(math.pi)) * F.exp(-x2) * series
    tail = F.aggregate(
        F.sequence(F.lit(_FRACTION_TERMS), F.lit(1), F.lit(-1)),
        x,
        lambda acc, k: x + (k / 2.0) / acc,
    )
    erfc_large = F.exp(-x2) / F.lit(math.sqrt(math.pi)) / tail
    return F.when(x < 2.0, F.lit(1.0) - erf_small).otherwise(erfc_large)


def two_sided_normal_p(z: Column) -> Column:
    """``2 * (1 - Phi(|z|))`` for a standard normal score ``z``."""
    return erfc(F.abs(z) / F.lit(math.sqrt(2.0)))
