"""Seeded, partition-independent randomness.

A draw ``u`` in ``[0, 1)`` is the first 13 hex digits of the MD5 of
``seed|tag|key`` read as an integer and divided by 2**52. It depends only on
the seed, a per-field tag and the row's key, so a retried task, another
partitioning or another engine (any SQL with ``md5``) gives the same value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_52 = float(2 ** 52)


def uniform(seed: int, tag: str, *keys: Column | str) -> Column:
    """A uniform double in ``[0, 1)`` for ``seed``, a field ``tag`` and the key columns."""
    parts = [F.lit(str(seed)), F.lit(tag)] + [F.col(k) if isinstance(k, str) else k for k in keys]
    digest = F.md5(F.concat_ws("|", *[p.cast("string") for p in parts]))
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("long") / F.lit(TWO_POW_52)


def random_int(u: Column, lo: int | Column, hi: int | Column) -> Column:
    """A uniform integer on the closed range ``[lo, hi]``."""
    lo_c = lo if isinstance(lo, Column) else F.lit(lo)
    hi_c = hi if isinstance(hi, Column) else F.lit(hi)
    return (lo_c + F.floor(u * (hi_c - lo_c + 1))).cast("long")


def random_choice(u: Column, values: list[str]) -> Column:
    """One of ``values``, each equally likely."""
    idx = (F.floor(u * len(values)) + 1).cast("int")
    return F.element_at(F.array(*[F.lit(v) for v in values]), idx)


def random_decimal(u: Column, lo_units: int, hi_units: int, scale: str, unit: str, type_: str) -> Column:
    """A decimal drawn as a whole number of ``unit`` steps on ``[lo_units, hi_units]``.

    Drawing whole steps keeps every value exact: for cents, ``unit='0.01'``.
    """
    steps = random_int(u, lo_units, hi_units)
    return (steps.cast(scale) * F.lit(unit).cast(scale)).cast(type_)


def random_date_offset(day: Column, u: Column, lo: int, hi: int) -> Column:
    """``day`` plus a whole number of days drawn uniformly on ``[lo, hi]``."""
    return F.date_add(day, random_int(u, lo, hi).cast("int"))
