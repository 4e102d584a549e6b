"""Comparison helpers for tests."""

from __future__ import annotations

import datetime
import decimal
import math

import pandas as pd


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if isinstance(v, (datetime.date, datetime.datetime, pd.Timestamp)):
        return pd.Timestamp(v).tz_localize(None) if pd.Timestamp(v).tzinfo else pd.Timestamp(v)
    if isinstance(v, decimal.Decimal):
        return int(v) if v == int(v) else float(v)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    if pd.isna(v):
        return None
    return v


def rows(df: pd.DataFrame, digits: int = 6, ordered: bool = False) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in r) for r in df.itertuples(index=False, name=None)]
    if not ordered:
        out.sort(key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))
    return out


def assert_same(spark_df, duck_pdf: pd.DataFrame, digits: int = 6, ordered: bool = False) -> None:
    got = spark_df.toPandas()
    assert list(got.columns) == list(duck_pdf.columns), (list(got.columns), list(duck_pdf.columns))
    a, b = rows(got, digits, ordered), rows(duck_pdf, digits, ordered)
    assert len(a) == len(b), (len(a), len(b))
    diff = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diff, diff[:5]
