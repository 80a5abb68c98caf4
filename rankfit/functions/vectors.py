"""Vector arithmetic on ``ARRAY<DOUBLE>`` columns, as JVM-side higher-order functions.

Rules shared by the element-wise functions:

* positions are matched by index and only the first ``min(len a, len b)`` are used
  (Spark's ``zip_with`` would pad the shorter array with NULLs, so both sides are
  sliced first);
* a NULL vector gives NULL, a NULL element gives a NULL result element, NaN and
  infinities follow IEEE arithmetic;
* empty inputs give an empty vector.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def _common(a: Column, b: Column) -> tuple[Column, Column]:
    n = F.least(F.size(a), F.size(b))
    return F.slice(a, 1, n), F.slice(b, 1, n)


def _elementwise(a: Column | str, b: Column | str, op) -> Column:
    a, b = _c(a), _c(b)
    sa, sb = _common(a, b)
    return F.when(a.isNull() | b.isNull(), F.lit(None)).otherwise(F.zip_with(sa, sb, op))


def vector_multiply(a: Column | str, b: Column | str) -> Column:
    """Element-wise product."""
    return _elementwise(a, b, lambda x, y: x * y)


def vector_subtract(a: Column | str, b: Column | str) -> Column:
    """Element-wise ``a - b``."""
    return _elementwise(a, b, lambda x, y: x - y)


def vector_add(a: Column | str, b: Column | str) -> Column:
    """Element-wise ``a + b``."""
    return _elementwise(a, b, lambda x, y: x + y)


def vector_dot(a: Column | str, b: Column | str) -> Column:
    """Dot product added left to right; NULL when a vector is NULL, when no position is
    used, or when a used element is NULL."""
    products = vector_multiply(a, b)
    total = F.aggregate(products, F.lit(0.0).cast("double"), lambda s, x: s + x)
    return F.when(F.size(products) > 0, total)


def vector_scale(k: Column | str | float, a: Column | str) -> Column:
    """``k * a`` element by element; NULL when ``k`` or ``a`` is NULL."""
    k = F.lit(k) if isinstance(k, (int, float)) else _c(k)
    a = _c(a)
    return F.when(k.isNull() | a.isNull(), F.lit(None)).otherwise(F.transform(a, lambda x: k * x))


def vector_zip(a: Column | str, b: Column | str) -> Column:
    """``ARRAY<STRUCT<a, b>>`` pairing positions ``0 .. min(len a, len b) - 1``."""
    return _elementwise(a, b, lambda x, y: F.struct(x.alias("a"), y.alias("b")))


def vector_range(start: Column | str | float, stop: Column | str | float, step: Column | str | float) -> Column:
    """``[start + i * step for i = 0..n]`` with ``n = floor((stop - start) / step)``.

    Empty when ``n < 0``; NULL when an argument is NULL or ``step <= 0``.
    """
    start, stop, step = (F.lit(float(x)) if isinstance(x, (int, float)) else _c(x) for x in (start, stop, step))
    n = F.floor((stop - start) / step)
    values = F.transform(F.sequence(F.lit(0).cast("long"), n), lambda i: start + i.cast("double") * step)
    return (
        F.when(start.isNull() | stop.isNull() | step.isNull() | (step <= 0), F.lit(None))
        .when(n < 0, F.array().cast("array<double>"))
        .otherwise(values)
    )
