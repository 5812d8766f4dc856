"""Guest roster comparison: standardise two guest lists and compare them by guest name.

Counting queries never build the pairs of lines that share a name: each side is first
counted per (roster, name, compared values), and the pair counts are products of those
counts.  Only the outputs that list pairs (the comparison itself and the field diff)
join line to line, and their size is the size of the answer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightaudit.functions import clean_text, plain_number, roster_date
from nightaudit.operators.lookup import sized_broadcast

# Separators that join several guests in one name cell.
NAME_SEPARATORS = "[、,，/]"
DEFAULT_YEAR = 2025
FIELDS = ("start_date", "end_date", "room_type", "price")
KEYS = ["roster_id", "name"]


def explode_names(lines: DataFrame) -> DataFrame:
    """One row per part of each non-null name cell, split on every separator; parts kept as given."""
    return (lines.filter(F.col("name").isNotNull())
            .select("*", F.posexplode(F.split("name", NAME_SEPARATORS, -1)).alias("_pos", "name_part"))
            .withColumn("part_no", (F.col("_pos") + 1).cast("int")).drop("_pos"))


def alias_map(synonyms: DataFrame) -> DataFrame:
    """Cleaned alias -> cleaned canonical code; an alias claimed twice goes to the greatest row_id."""
    return (synonyms.select(clean_text("alias").alias("alias"), "row_id", clean_text("canonical").alias("canonical"))
            .groupBy("alias").agg(F.max_by("canonical", "row_id").alias("canonical")))


def remap_room_types(lines: DataFrame, aliases: DataFrame, column: str = "room_type") -> DataFrame:
    """Add room_type_clean and mapped (one hop through the alias map, else the cleaned value)."""
    amap = sized_broadcast(aliases.select(F.col("alias").alias("_alias"), F.col("canonical").alias("_canonical")))
    cleaned = lines.withColumn("room_type_clean", clean_text(column))
    return (cleaned.join(amap, cleaned["room_type_clean"] == amap["_alias"], "left")
            .withColumn("mapped", F.coalesce("_canonical", "room_type_clean")).drop("_alias", "_canonical"))


def standardize(lines: DataFrame, aliases: DataFrame, default_year: int = DEFAULT_YEAR,
                ignore_case: bool = True, mapped_side: int = 2) -> DataFrame:
    """One row per cleaned guest name with typed dates and price; one side's room types mapped.

    The cleaned values come out of one generator step, so the empty-name filter reads them
    instead of repeating the normalisation.
    """
    parts = explode_names(lines)
    name = clean_text("name_part")
    if ignore_case:
        name = F.lower(name)
    cleaned = F.struct(name.alias("name"), roster_date("start_date", default_year).alias("start_date"),
                       roster_date("end_date", default_year).alias("end_date"), F.col("room_type").alias("room_type"),
                       plain_number("price").alias("price"))
    typed = (parts.select("row_id", "part_no", "roster_id", "side", F.inline(F.array(cleaned)))
             .filter(F.col("name").isNotNull() & (F.col("name") != "")))
    mapped = remap_room_types(typed, aliases)
    room = F.when(F.col("side") == mapped_side, F.col("mapped")).otherwise(F.col("room_type_clean"))
    return mapped.select("row_id", "part_no", "roster_id", "side", "name", "start_date", "end_date",
                         room.alias("room_type"), "price")


def presence(std: DataFrame) -> DataFrame:
    """Per (roster, name): lines on each side and whether the name is on both, left only or right only."""
    counts = std.groupBy(*KEYS).agg(
        F.count(F.when(F.col("side") == 1, F.lit(1))).alias("left_rows"),
        F.count(F.when(F.col("side") == 2, F.lit(1))).alias("right_rows"))
    side = (F.when((F.col("left_rows") > 0) & (F.col("right_rows") > 0), F.lit("both"))
            .when(F.col("left_rows") > 0, F.lit("left_only")).otherwise(F.lit("right_only")))
    return counts.select(*KEYS, side.alias("side"), "left_rows", "right_rows")


def _same(a: str, b: str) -> Column:
    return F.col(a).eqNullSafe(F.col(b))


def matched_pair_counts(std: DataFrame) -> DataFrame:
    """Per (roster, name): pairs of a left and a right line agreeing on every field (null equals null)."""
    def side(n: int) -> DataFrame:
        return (std.filter(F.col("side") == n).groupBy(*KEYS, *FIELDS).agg(F.count(F.lit(1)).alias(f"n{n}"))
                .select(*KEYS, *[F.col(f).alias(f"{f}_{n}") for f in FIELDS], f"n{n}"))

    left, right = side(1), side(2)
    cond = [left[k] == right[k] for k in KEYS] + [left[f"{f}_1"].eqNullSafe(right[f"{f}_2"]) for f in FIELDS]
    joined = left.join(right, cond, "inner")
    return (joined.groupBy(left["roster_id"], left["name"])
            .agg(F.sum(F.col("n1") * F.col("n2")).cast("bigint").alias("pairs")))


def _side(std: DataFrame, n: int) -> DataFrame:
    return std.filter(F.col("side") == n).select(*KEYS, *[F.col(f).alias(f"{f}_{n}") for f in FIELDS])


def name_pairs(std: DataFrame) -> DataFrame:
    """One row per pair of a left and a right line that share (roster, name), and whether all fields agree."""
    agree = F.lit(True)
    for f in FIELDS:
        agree = agree & _same(f"{f}_1", f"{f}_2")
    return _side(std, 1).join(_side(std, 2), KEYS).select(
        *KEYS, F.lit("both").alias("side"), *[f"{f}_{n}" for n in (1, 2) for f in FIELDS], agree.alias("matched"))


def unpaired(std: DataFrame, n: int) -> DataFrame:
    """Lines of side ``n`` whose name the other list of their roster lacks, in the columns of ``name_pairs``."""
    other = 3 - n
    alone = _side(std, n).join(std.filter(F.col("side") == other).select(*KEYS), KEYS, "left_anti")
    absent = {f"{f}_{other}": F.lit(None).cast(std.schema[f].dataType) for f in FIELDS}
    return alone.withColumns(absent).select(
        *KEYS, F.lit("left_only" if n == 1 else "right_only").alias("side"),
        *[f"{f}_{k}" for k in (1, 2) for f in FIELDS], F.lit(False).alias("matched"))


def compare(std: DataFrame) -> DataFrame:
    """Both lists compared on (roster, name): one row per pair, or per unpaired line.

    The three parts are inner and anti joins, which adaptive execution can split where a name
    is frequent; it cannot split a full outer join.
    """
    return name_pairs(std).unionByName(unpaired(std, 1)).unionByName(unpaired(std, 2))


def field_diff(std: DataFrame) -> DataFrame:
    """Four rows per pair of lines sharing a name: each field's values as text and whether they differ."""
    pairs = name_pairs(std)

    def text(f: str, n: int) -> Column:
        c = F.col(f"{f}_{n}")
        if f == "price":
            return F.when(c.isNotNull(), F.format_string("%.2f", c))
        if f == "room_type":
            return c
        return F.date_format(c, "yyyy-MM-dd")

    cells = F.array(*[F.struct(F.lit(f).alias("field"), text(f, 1).alias("value_1"), text(f, 2).alias("value_2"),
                               (~_same(f"{f}_1", f"{f}_2")).alias("differs")) for f in FIELDS])
    return pairs.select(*KEYS, F.inline(cells))


def roster_counts(std: DataFrame) -> DataFrame:
    """Per roster: name pairs, fully matching pairs, and lines whose name is on one side only."""
    pres = presence(std)
    matched = matched_pair_counts(std).groupBy("roster_id").agg(F.sum("pairs").alias("matched"))
    per_roster = pres.groupBy("roster_id").agg(
        F.sum(F.col("left_rows") * F.col("right_rows")).cast("bigint").alias("paired"),
        F.sum(F.when(F.col("right_rows") == 0, F.col("left_rows")).otherwise(F.lit(0))).cast("bigint").alias("left_only"),
        F.sum(F.when(F.col("left_rows") == 0, F.col("right_rows")).otherwise(F.lit(0))).cast("bigint").alias("right_only"))
    return per_roster.join(matched, "roster_id", "left").select(
        "roster_id", "paired", F.coalesce("matched", F.lit(0)).cast("bigint").alias("matched"), "left_only", "right_only")


def field_mismatch_counts(std: DataFrame) -> DataFrame:
    """Per roster and compared field: pairs of lines sharing a name, and how many disagree.

    Pairs are never built: per field, each side is counted per (roster, name, value); equal
    pairs are products of matching counts (null equal to null), all pairs are products of
    the per-name counts, and the difference is the disagreeing pairs.
    """
    pres = presence(std).select("roster_id", "name", (F.col("left_rows") * F.col("right_rows")).alias("pairs"))
    all_pairs = pres.groupBy("roster_id").agg(F.sum("pairs").alias("pairs"))
    out = None
    for f in FIELDS:
        def side(n: int) -> DataFrame:
            return (std.filter(F.col("side") == n).groupBy(*KEYS, F.col(f).alias(f"v{n}"))
                    .agg(F.count(F.lit(1)).alias(f"n{n}")))

        left, right = side(1), side(2)
        cond = [left[k] == right[k] for k in KEYS] + [left["v1"].eqNullSafe(right["v2"])]
        equal = (left.join(right, cond, "inner").groupBy(left["roster_id"])
                 .agg(F.sum(F.col("n1") * F.col("n2")).alias("equal")))
        per_field = (all_pairs.join(equal, "roster_id", "left")
                     .select("roster_id", F.lit(f).alias("field"), F.col("pairs").cast("bigint").alias("pairs"),
                             (F.col("pairs") - F.coalesce("equal", F.lit(0))).cast("bigint").alias("mismatched")))
        out = per_field if out is None else out.unionByName(per_field)
    return out.filter(F.col("pairs") > 0)
