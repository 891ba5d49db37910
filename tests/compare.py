"""Bag comparison of query results with a floating-point tolerance."""

from __future__ import annotations

import datetime as dt
import math


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 6)) if isinstance(v, float) else repr(v)) for v in row)


def bag_difference(a, b, rel: float = 1e-9, abs_tol: float = 1e-6) -> str | None:
    """None when the row lists are equal as bags, else the first difference."""
    if len(a) != len(b):
        return f"row counts differ: {len(a)} vs {len(b)}"
    a = sorted((tuple(_norm(v) for v in r) for r in a), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in b), key=_key)
    for x, y in zip(a, b):
        if len(x) != len(y):
            return f"widths differ: {x} vs {y}"
        for u, v in zip(x, y):
            numbers = isinstance(u, (int, float)) and isinstance(v, (int, float)) and not isinstance(u, bool)
            if numbers:
                if not math.isclose(u, v, rel_tol=rel, abs_tol=abs_tol):
                    return f"{x} vs {y}"
            elif u != v:
                return f"{x} vs {y}"
    return None
