"""Multiset comparison of result rows with a relative tolerance on floats."""

import datetime
import math


def _norm(v):
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(v):
    if isinstance(v, tuple):
        return tuple(_key(x) for x in v)
    if v is None:
        return (0, "")
    if isinstance(v, float):
        return (3, "nan") if math.isnan(v) else (1, float(f"{v:.6g}"))
    if isinstance(v, (bool, int)):
        return (1, float(v))
    return (2, str(v))


def _close(a, b, rel):
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    numeric = (int, float)
    if isinstance(a, numeric) and isinstance(b, numeric) and not isinstance(a, bool) and not isinstance(b, bool):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= rel * max(abs(a), abs(b)) + 1e-12
    return a == b


def assert_same_rows(got, want, rel=1e-9):
    left = sorted((_norm(r) for r in got), key=_key)
    right = sorted((_norm(r) for r in want), key=_key)
    assert len(left) == len(right), f"{len(left)} rows != {len(right)} rows"
    for a, b in zip(left, right):
        assert _close(a, b, rel), f"{a} != {b}"
