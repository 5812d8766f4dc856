"""Uploaded files whose headers differ: finding each file's columns, and reading all files through them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightaudit.functions import trim_ws
from nightaudit.operators.lookup import sized_broadcast


def owner_of(file_id: str, root: str) -> Column:
    """The property or list that a file belongs to: the first folder below ``root`` in its path, as ``12`` or ``name=12``.

    A file in ``root`` itself is named so instead, as ``12.csv``.
    """
    return F.regexp_extract(below(file_id, root), "^(?:[^/=]*=)?([^/]*?)(?:/|[.][^/.]*$)", 1).try_cast("bigint")


def below(file_id: str, root: str) -> Column:
    """A file's path from ``root`` on; both may or may not name their file system."""
    def plain(path: Column) -> Column:
        return F.regexp_replace(path, "^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?/*", "/")

    return F.substr(plain(F.col(file_id)), F.length(plain(F.lit(root.rstrip("/")))) + 2)


def _first(found: list[Column]) -> Column:
    """The first position that is not 0, or null."""
    return F.coalesce(*[F.nullif(place, F.lit(0)) for place in found])


def find_columns(header: Column, aliases: dict[str, tuple[str, ...]], contained: bool = True) -> dict[str, Column]:
    """The 1-based place of each role's column in a header, or null.

    The first alias that equals a header counts, else the first that is contained in one, in the leftmost such
    header.  A header that equals another role's alias is that role's alone.  Without ``contained`` only equal
    headers count, as for columns that a user has chosen.
    """
    exact = {role: _first([F.array_position(header, F.lit(name)) for name in names]) for role, names in aliases.items()}
    if not contained:
        return exact
    taken = F.array(*exact.values())

    def holding(name: str) -> Column:
        fits = F.transform(header, lambda h, i: F.coalesce(h.contains(name) & ~F.coalesce(F.array_contains(taken, (i + 1).cast("bigint")), F.lit(False)), F.lit(False)))
        return F.array_position(fits, F.lit(True))

    return {role: F.coalesce(exact[role], _first([holding(name) for name in names])) for role, names in aliases.items()}


def describe_files(grid: DataFrame, aliases: dict[str, tuple[str, ...]], optional: tuple[str, ...] = (),
                   contained: bool = True) -> DataFrame:
    """One row per file: its number of data rows, its ``error``, the roles ``missing`` in its header, and where the others are.

    ``places`` maps each role to its column.  A file is ``usable`` if it could be read and lacks no role but ``optional`` ones.
    """
    filled = F.exists("cells", lambda x: x.isNotNull() & (x != ""))
    files = grid.groupBy("file_id").agg(
        F.max(F.when(F.col("row_no") == 0, F.transform("cells", lambda h: trim_ws(h)))).alias("header"),
        F.count(F.when((F.col("row_no") > 0) & filled, F.lit(1))).alias("rows"), F.max("error").alias("error"))
    header = F.coalesce("header", F.array().cast("array<string>"))
    places = find_columns(F.col("header"), aliases, contained)
    found = files.withColumn("header", header).select("file_id", "rows", "error", F.struct(*[c.alias(r) for r, c in places.items()]).alias("places"))
    missing = F.filter(F.array(*[F.when(F.col(f"places.{r}").isNull(), F.lit(r)) for r in aliases if r not in optional]), lambda r: r.isNotNull())
    return found.withColumn("missing", missing).withColumn("usable", F.col("error").isNull() & (F.size("missing") == 0))


def read_roles(grid: DataFrame, files: DataFrame) -> DataFrame:
    """The data rows of all usable files with a text column for every role; empty text is null, blank rows are none."""
    roles = files.schema["places"].dataType.fieldNames()
    rows = grid.filter((F.col("row_no") > 0) & F.exists("cells", lambda x: x.isNotNull() & (x != "")))
    bound = rows.join(sized_broadcast(files.filter("usable").select("file_id", "places")), "file_id")
    cells = [F.nullif(F.get("cells", F.col(f"places.{r}") - 1), F.lit("")).alias(r) for r in roles]
    return bound.select("file_id", "row_no", *cells)


def all_of(conditions: list[Column]) -> Column:
    return reduce(Column.__and__, conditions, F.lit(True))
