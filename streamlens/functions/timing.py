"""Epoch-aligned time buckets as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bucket_start(ts, seconds: int) -> Column:
    """Start of the epoch-aligned ``[start, start + seconds)`` bucket holding ts."""
    us = F.unix_micros(_col(ts))
    width = F.lit(int(seconds * MICROS))
    return F.timestamp_micros(us - F.pmod(us, width))


def bucket_index(ts, seconds: int) -> Column:
    """Epoch-aligned bucket number of ts (floor of micros / width)."""
    us = F.unix_micros(_col(ts))
    width = int(seconds * MICROS)
    return ((us - F.pmod(us, F.lit(width))) / F.lit(width)).cast("long")


def index_start(index, seconds: int) -> Column:
    """Start timestamp of bucket number ``index``."""
    return F.timestamp_micros(_col(index) * F.lit(int(seconds * MICROS)))


def shift(ts, seconds: float) -> Column:
    return F.timestamp_micros(F.unix_micros(_col(ts)) + F.lit(int(seconds * MICROS)))
