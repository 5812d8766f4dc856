"""DuckDB expressions used to write the reference SQL of the queries.

Each query that can be stated in SQL keeps that SQL as a constant beside its code; the
tests run it with DuckDB over the same Parquet tables (registered as views under their
names) and compare the rows.  These helpers spell out, in DuckDB's dialect, the same
rules the Spark column functions implement.
"""

from __future__ import annotations

# Unicode white space (as Python's str.isspace() knows it) for RE2 character classes.
WS = r"\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}"
PLAIN_DECIMAL = r"[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)"


def trim(x: str) -> str:
    return f"regexp_replace({x}, '^[{WS}]+|[{WS}]+$', '', 'g')"


def number(x: str) -> str:
    t = trim(x)
    return f"(CASE WHEN regexp_full_match({t}, '{PLAIN_DECIMAL}') THEN CAST({t} AS DOUBLE) END)"


def _make_date(year: str, month: str, day: str) -> str:
    return f"try(make_date(CAST({year} AS INTEGER), CAST({month} AS INTEGER), CAST({day} AS INTEGER)))"


def yy_date(x: str) -> str:
    h = f"split_part({x}, ' ', 1)"
    return (f"(CASE WHEN regexp_full_match({h}, '[0-9]{{2}}/[0-9]{{1,2}}/[0-9]{{1,2}}') THEN "
            f"{_make_date(f'2000 + CAST(split_part({h}, chr(47), 1) AS INTEGER)', f'split_part({h}, chr(47), 2)', f'split_part({h}, chr(47), 3)')} END)")


def compact_date(x: str) -> str:
    return (f"(CASE WHEN regexp_full_match({x}, '[0-9]{{6}}') THEN "
            f"{_make_date(f'2000 + CAST(substr({x}, 1, 2) AS INTEGER)', f'substr({x}, 3, 2)', f'substr({x}, 5, 2)')} END)")


def ymd_date(x: str) -> str:
    h = f"replace(split_part({x}, ' ', 1), '-', '/')"
    ok = (f"regexp_full_match(split_part({x}, ' ', 1), "
          f"'[0-9]{{4}}/[0-9]{{1,2}}/[0-9]{{1,2}}|[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')")
    return (f"(CASE WHEN {ok} THEN "
            f"{_make_date(f'split_part({h}, chr(47), 1)', f'split_part({h}, chr(47), 2)', f'split_part({h}, chr(47), 3)')} END)")


def typed_bookings_cte(list_name: str = "dashboard") -> str:
    """CTEs ``typed`` (typed bookings) and ``nights`` (one row per R/I booking night)."""
    return f"""
typed_raw AS (
  SELECT e.row_id, e.property_id, e.status, e.room_type, d.building, e.market,
         {number('e.rooms')} AS rooms_d, {number('e.rate')} AS rate,
         {yy_date('e.arrival')} AS arrival, {yy_date('e.departure')} AS departure
  FROM reservation_export e
  JOIN (SELECT DISTINCT room_type, building FROM room_catalog WHERE list_name = '{list_name}') d
    ON e.room_type = d.room_type),
typed AS (
  SELECT row_id, property_id, status, room_type, building, market,
         TRY_CAST(trunc(rooms_d) AS INTEGER) AS rooms, rate, arrival, departure,
         CAST(departure - arrival AS INTEGER) AS nights
  FROM typed_raw
  WHERE rooms_d IS NOT NULL AND rate IS NOT NULL AND arrival IS NOT NULL AND departure IS NOT NULL
    AND TRY_CAST(trunc(rooms_d) AS INTEGER) IS NOT NULL),
nights AS (
  SELECT row_id, property_id, building, room_type, status, market, rooms, rate,
         CAST(arrival + CAST(unnest(range(nights)) AS INTEGER) AS DATE) AS stay_date
  FROM typed WHERE status IN ('R', 'I') AND nights > 0)"""


def band_case(bands: dict[str, list[str]], bounds) -> str:
    """CASE expression giving the right-closed band number of ``rate`` in its building."""
    parts = []
    for building, labels in bands.items():
        whens = " ".join(f"WHEN rate <= {b} THEN {i + 1}" for i, b in enumerate(bounds(labels)))
        parts.append(f"WHEN building = '{building}' THEN CASE WHEN rate IS NULL THEN NULL {whens} ELSE {len(labels)} END")
    return f"(CASE {' '.join(parts)} END)"


def band_label_case(bands: dict[str, list[str]], band_no: str = "band_no") -> str:
    parts = []
    for building, labels in bands.items():
        items = ", ".join(f"'{x}'" for x in labels)
        parts.append(f"WHEN building = '{building}' THEN [{items}][{band_no}]")
    return f"(CASE {' '.join(parts)} END)"
