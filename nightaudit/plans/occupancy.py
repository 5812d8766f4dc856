"""Occupancy figures typed in per building and day, and the morning briefings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nightaudit.operators import occupancy
from nightaudit.plans import duckdb_parts as sql
from nightaudit.plans.common import finish_run, start_run, write_and_read
from nightaudit.sources.tables import read_table

# Reference SQL (DuckDB) of the occupancy queries.
_IN_FORCE = f"""WITH
f AS (SELECT *, upper({sql.trim('building')}) AS b FROM occupancy_figures),
inforce AS (
  SELECT property_id, b AS building, day, entry_id, forecast_pct, actual_pct, monday_forecast_pct, avg_rate
  FROM (SELECT *, row_number() OVER (PARTITION BY property_id, b, day ORDER BY entered_at DESC, entry_id DESC) AS rn
        FROM f WHERE b IN ('A', 'B')) x WHERE rn = 1)"""
LATEST_OCCUPANCY_FIGURES_SQL = f"""{_IN_FORCE}
SELECT * FROM inforce"""
WEEKLY_OCCUPANCY_TOTALS_SQL = f"""{_IN_FORCE}
SELECT property_id, building, CAST(date_trunc('week', day) AS DATE) AS week_start,
       CAST(SUM(coalesce(actual_pct, 0)) AS DECIMAL(19, 2)) AS total_actual,
       CAST(SUM(coalesce(forecast_pct, 0)) AS DECIMAL(19, 2)) AS total_forecast,
       CAST(SUM(coalesce(actual_pct, 0)) - SUM(coalesce(forecast_pct, 0)) AS DECIMAL(20, 2)) AS difference
FROM inforce GROUP BY ALL"""
OCCUPANCY_VARIANCE_REPORT_SQL = f"""{_IN_FORCE},
weeks AS (SELECT DISTINCT property_id, building, CAST(date_trunc('week', day) AS DATE) AS week_start FROM inforce),
days AS (SELECT property_id, building, week_start, CAST(week_start + CAST(d AS INTEGER) AS DATE) AS day, d
         FROM weeks, range(7) t(d))
SELECT w.property_id, w.building, w.week_start, w.day, strftime(w.day, '%m/%d') AS day_label,
       ['周一', '周二', '周三', '周四', '周五', '周六', '周日'][w.d + 1] AS weekday,
       coalesce(i.forecast_pct, 0) AS forecast_pct, coalesce(i.actual_pct, 0) AS actual_pct,
       coalesce(i.actual_pct, 0) - coalesce(i.forecast_pct, 0) AS same_day_variance,
       coalesce(i.monday_forecast_pct, 0) AS monday_forecast_pct,
       coalesce(i.actual_pct, 0) - coalesce(i.monday_forecast_pct, 0) AS monday_variance,
       coalesce(i.avg_rate, 0) AS avg_rate
FROM days w LEFT JOIN inforce i ON i.property_id = w.property_id AND i.building = w.building AND i.day = w.day"""


def _text2(x: str) -> str:
    return f"CAST(CAST({x} AS DECIMAL(18, 2)) AS VARCHAR)"


def _signed(x: str) -> str:
    return f"(CASE WHEN {x} >= 0 THEN '+' ELSE '' END || {_text2(x)} || '%')"


_A, _F, _M, _R = (f"coalesce({c}, 0)" for c in ("actual_pct", "forecast_pct", "monday_forecast_pct", "avg_rate"))
WEEKLY_TOTAL_TEXTS_SQL = f"""WITH t AS ({WEEKLY_OCCUPANCY_TOTALS_SQL})
SELECT property_id, building, week_start, {_text2('total_actual')} || '%' AS actual_text, {_text2('total_forecast')} || '%' AS forecast_text,
       CASE WHEN difference >= 0 THEN '+' ELSE '' END || {_text2('difference')} AS difference_text
FROM t"""
FORMAT_VARIANCE_METRICS_SQL = f"""{_IN_FORCE}
SELECT property_id, building, day, {_text2(_F)} || '%' AS forecast_text, {_text2(_A)} || '%' AS actual_text,
       {_signed(f"({_A} - {_F})")} AS same_day_text, {_text2(_M)} || '%' AS monday_text,
       {_signed(f"({_A} - {_M})")} AS monday_variance_text, {_text2(_R)} AS rate_text
FROM inforce"""
FORECAST_ACCURACY_BY_MONTH_SQL = f"""{_IN_FORCE}
SELECT property_id, building, CAST(date_trunc('month', day) AS DATE) AS month,
       COUNT(*) FILTER (WHERE actual_pct IS NOT NULL AND forecast_pct IS NOT NULL) AS days,
       AVG(abs(CAST(actual_pct AS DOUBLE) - CAST(forecast_pct AS DOUBLE))) AS mean_abs_error,
       AVG(CAST(actual_pct AS DOUBLE) - CAST(forecast_pct AS DOUBLE)) AS mean_bias,
       AVG(abs(CAST(actual_pct AS DOUBLE) - CAST(monday_forecast_pct AS DOUBLE))) AS monday_mean_abs_error
FROM inforce GROUP BY ALL"""


def _one(c: str) -> str:
    return f"printf('%.1f', {c})"


def _building_text(p: str, label: str) -> str:
    return (f"'{label}出租率' || {_one(p + '_occupancy_pct')} || '%，收入' || {_one(p + '_revenue')} || '元，平均房价' || "
            f"{_one(p + '_avg_rate')} || '元，总人数' || {p}_guests || '人，餐厅' || {p}_restaurant_guests || '人。'")


DAILY_BRIEFINGS_SQL = f"""
SELECT property_id, day, entry_id,
       '昨日' || {_building_text('a', 'A楼')} || {_building_text('b', 'B楼')} || '目前on book出租率A楼' ||
       {_one('a_on_book_pct')} || '%，B楼' || {_one('b_on_book_pct')} || '%。小程序订房昨日' || app_nights_yesterday ||
       '间夜，今日' || app_nights_today || '间夜。' AS briefing
FROM (SELECT *, row_number() OVER (PARTITION BY property_id, day ORDER BY entered_at DESC, entry_id DESC) AS rn
      FROM briefing_figures) x WHERE rn = 1"""


def _in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    return occupancy.figures_in_force(read_table(spark, data_dir, "occupancy_figures"))


def latest_occupancy_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    return _in_force(spark, data_dir)


def occupancy_variance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: write the weekly variance table and the weekly totals per property; returns the table."""
    run = start_run(spark, "occupancy_variance")
    in_force = write_and_read(spark, _in_force(spark, data_dir), f"{run}/figures_in_force")
    table = write_and_read(spark, occupancy.weekly_table(in_force), f"{run}/weekly", partition_by=["property_id"],
                           range_keys=["property_id", "building", "day"])
    write_and_read(spark, occupancy.weekly_totals(in_force), f"{run}/weekly_totals")
    finish_run(spark, run)
    return table


def weekly_occupancy_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return occupancy.weekly_totals(_in_force(spark, data_dir))


def format_variance_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return occupancy.variance_texts(_in_force(spark, data_dir))


def weekly_total_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return occupancy.weekly_total_texts(weekly_occupancy_totals(spark, data_dir))


def forecast_accuracy_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return occupancy.monthly_accuracy(_in_force(spark, data_dir))


def daily_briefings(spark: SparkSession, data_dir: str) -> DataFrame:
    return occupancy.briefings(read_table(spark, data_dir, "briefing_figures"))
