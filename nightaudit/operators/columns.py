"""Binding source headers to the columns a job needs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightaudit.sources.tables import MissingColumnsError

# Header names a booking export may use for each of the seven booking columns, after
# trimming and upper-casing: the Chinese header first, then English aliases.
BOOKING_HEADER_ALIASES: dict[str, tuple[str, ...]] = {
    "status": ("状态", "STATUS"),
    "room_type": ("房类", "ROOM CATEGORY", "ROOM_TYPE", "ROOM TYPE"),
    "rooms": ("房数", "ROOMS"),
    "arrival": ("到达", "ARRIVAL"),
    "departure": ("离开", "DEPARTURE"),
    "rate": ("房价", "RATE"),
    "market": ("市场码", "MARKET"),
}

# Alias lists of the order audit, per role, in the order they are tried.
CHANNEL_ORDER_ALIASES: dict[str, tuple[str, ...]] = {
    "order_id": ("订单号", "订单号码", "order_id"),
    "confirmation_no": ("确认号", "酒店确认号", "confirmation_no"),
    "guest_name": ("客人姓名", "姓名", "入住人", "宾客姓名", "guest_name"),
    "arrival": ("到达", "入住日期", "到店日期", "arrival"),
    "departure": ("离开", "离店日期", "departure"),
}
HOTEL_ORDER_ALIASES: dict[str, tuple[str, ...]] = {
    "booking_id": ("预订号", "booking_id"),
    "third_party_id": ("第三方预定号", "第三方预订号", "third_party_id"),
    "guest_name": ("姓名", "名字", "客人姓名", "宾客姓名", "guest_name"),
    "departure": ("离开", "离店日期", "departure"),
    "room_no": ("房号", "room_no"),
    "status": ("状态", "status"),
}


def named(column: str) -> Column:
    """The column of exactly this name, dots and backticks included."""
    return F.col("`" + column.replace("`", "``") + "`")


def normalize_headers(df: DataFrame, aliases: dict[str, tuple[str, ...]] = BOOKING_HEADER_ALIASES,
                      keep=("row_id", "property_id", "exported_at")) -> DataFrame:
    """Trim and upper-case headers, rename aliases to the booking columns, fail listing any missing."""
    found: dict[str, str] = {}
    for column in df.columns:
        header = column.strip().upper()
        for target, names in aliases.items():
            if target not in found and (header in names or header == target.upper()):
                found[target] = column
    missing = [t for t in aliases if t not in found]
    if missing:
        raise MissingColumnsError(f"export lacks required columns: {', '.join(missing)}")
    kept = [c for c in df.columns if c in keep and c not in found.values()]
    return df.select(*map(named, kept), *[named(src).alias(target) for target, src in found.items()])


def resolve_columns(columns: list[str], aliases: dict[str, tuple[str, ...]]) -> tuple[dict[str, str], list[str]]:
    """Find each target's column: the first exact alias, else the first header containing an alias.

    Targets are resolved in order and a header taken by one target is not offered to the
    next.  Returns (target -> header, missing targets).
    """
    taken: set[str] = set()
    found: dict[str, str] = {}
    for target, names in aliases.items():
        free = [c for c in columns if c not in taken]
        hit = next((c for name in names for c in free if c.strip() == name), None)
        if hit is None:
            hit = next((c for name in names for c in free if name in c), None)
        if hit is not None:
            found[target] = hit
            taken.add(hit)
    return found, [t for t in aliases if t not in found]


def project_roles(df: DataFrame, roles: dict[str, str | None], required=("name",),
                  keep=("row_id", "roster_id", "property_id", "side")) -> DataFrame:
    """Project ``df`` onto roles chosen by the user ({role: column or None}).

    Only the ``required`` roles must be mapped; an unmapped role becomes a null text column.
    """
    missing = [r for r in required if not roles.get(r)]
    if missing:
        raise MissingColumnsError(f"roles without a column: {', '.join(missing)}")
    absent = [c for c in roles.values() if c and c not in df.columns]
    if absent:
        raise MissingColumnsError(f"mapped columns not in the input: {', '.join(absent)}")
    kept = [c for c in keep if c in df.columns]
    return df.select(*map(named, kept), *[(named(c) if c else F.lit(None).cast("string")).alias(r) for r, c in roles.items()])
