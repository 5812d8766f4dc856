"""Order-sensitive jobs give the same rows whatever the input's partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from nightaudit.operators import matching, reports
from nightaudit.sources.tables import read_table
from tests.compare import rows_of


def _scrambled(df, n=7):
    return df.repartition(n, F.xxhash64(*df.columns))


def test_audit_ignores_partitioning(spark, sf0001):
    orders = matching.order_keys(read_table(spark, sf0001, "channel_orders"))
    hotel = matching.hotel_keys(read_table(spark, sf0001, "pms_orders"))
    plain = matching.waterfall_match(orders, hotel, checkpoint=False)
    scrambled = matching.waterfall_match(_scrambled(orders), _scrambled(hotel).coalesce(3), checkpoint=False)
    assert rows_of(plain) == rows_of(scrambled)


def test_report_walk_ignores_partitioning(spark, sf0001):
    cells = read_table(spark, sf0001, "report_cells")
    cols = ["file_id", "row_no", "kind", "section", "group_name", "market"]
    plain = reports.walk_rows(cells).select(*cols)
    scrambled = reports.walk_rows(_scrambled(cells, 5)).select(*cols)
    assert rows_of(plain) == rows_of(scrambled)
