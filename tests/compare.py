"""Order-free comparison of result rows, tolerant of float summation order."""

from __future__ import annotations

import datetime
import math
from collections import Counter
from decimal import Decimal


def normalize(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, int):
        return v
    if isinstance(v, (datetime.datetime, datetime.date)):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(normalize(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(normalize(x) for x in v)
    return v


def rows_of(df) -> Counter:
    return Counter(tuple(normalize(x) for x in row) for row in df.collect())


def assert_same_rows(spark_df, duck_rows: list[tuple], columns: list[str] | None = None) -> None:
    if columns is not None:
        assert spark_df.columns == columns, f"columns {spark_df.columns} != {columns}"
    got = rows_of(spark_df)
    want = Counter(tuple(normalize(x) for x in row) for row in duck_rows)
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}")


def assert_close_rows(spark_df, duck_rows: list[tuple], columns: list[str], keys: int) -> None:
    """Compare rows found by their first ``keys`` columns; numbers may differ by one part in a billion.

    Unlike rounding both sides, this also holds for quotients that end just where rounding would cut them.
    """
    assert spark_df.columns == columns, f"columns {spark_df.columns} != {columns}"
    rows = spark_df.collect()
    got, want = {tuple(r)[:keys]: tuple(r) for r in rows}, {tuple(r)[:keys]: tuple(r) for r in duck_rows}
    assert len(got) == len(rows) and len(rows) == len(duck_rows) and got.keys() == want.keys()
    for key, row in got.items():
        for name, a, b in zip(columns, row, want[key]):
            same = math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) if isinstance(a, float) and b is not None else a == b
            assert same, f"{key}: {name} is {a}, not {b}"
