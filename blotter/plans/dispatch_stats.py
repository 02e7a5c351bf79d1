"""Dispatch reports: response times, officer workload, call volumes, outcomes and repeat addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.addresses import address_key
from blotter.functions.dates import hours_between, seconds_between
from blotter.functions.identifiers import officer_id
from blotter.functions.text import clean, clean_upper, strip
from blotter.plans.dispatch_common import CALLS, UNITS, newest_versions, wall
from blotter.session import use_utc
from blotter.sources.files import read_table


def unit_response_times(spark: SparkSession, base: str) -> DataFrame:
    """Per unit: assignments, those with a dispatch-to-arrival time, and mean and maximum response seconds."""
    use_utc(spark)
    units = read_table(spark, base, UNITS).dropDuplicates(["Dispatch_Type_ID"])
    staged = units.select(clean_upper("Unit").alias("unit"), wall("TimeDisp").alias("d"), wall("TimeArr").alias("a"))
    resp = F.when(F.col("a") >= F.col("d"), seconds_between(F.col("a"), F.col("d")))
    return (
        staged.select("unit", resp.alias("r"))
        .groupBy("unit")
        .agg(F.count(F.lit(1)).alias("assignments"), F.count("r").alias("responded"),
             F.avg("r").alias("mean_response_s"), F.max("r").alias("max_response_s"))
    )


def officer_workload(spark: SparkSession, base: str) -> DataFrame:
    """Per officer id on unit assignments: calls, assignments and busy hours (the system account included)."""
    use_utc(spark)
    units = read_table(spark, base, UNITS).dropDuplicates(["Dispatch_Type_ID"])
    staged = units.select(officer_id("OfficerID").alias("officer_id"), "Dis_ID", "Dispatch_Type_ID",
                          wall("TimeDisp").alias("d"), wall("TimeComp").alias("c"))
    busy = F.when(F.col("c") >= F.col("d"), hours_between(F.col("c"), F.col("d")))
    return (
        staged.filter("officer_id is not null")
        .select("officer_id", "Dis_ID", "Dispatch_Type_ID", busy.alias("h"))
        .groupBy("officer_id")
        .agg(F.count_distinct("Dis_ID").alias("calls"), F.count_distinct("Dispatch_Type_ID").alias("assignments"),
             F.coalesce(F.sum("h"), F.lit(0.0)).alias("busy_hours"))
    )


def call_volume_by_zone_day(spark: SparkSession, base: str) -> DataFrame:
    """Distinct calls per zone and local day, from each call's newest version."""
    use_utc(spark)
    calls = newest_versions(read_table(spark, base, CALLS).select("Dis_ID", "upsize_ts", "ZONE_ID", "CFS_DateTimeJanet"), "Dis_ID")
    return (
        calls.select(clean("ZONE_ID").alias("zone_id"), F.to_date(wall("CFS_DateTimeJanet")).alias("day"), "Dis_ID")
        .filter("day is not null")
        .groupBy("zone_id", "day")
        .agg(F.count_distinct("Dis_ID").alias("calls"))
    )


def call_type_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """Calls by call type and final disposition, with each disposition's share of its type."""
    calls = newest_versions(read_table(spark, base, CALLS).select("Dis_ID", "upsize_ts", "TYPE_ID", "ClearedBy"), "Dis_ID")
    counts = (
        calls.select(strip("TYPE_ID").alias("type_id"), clean("ClearedBy").alias("cleared_by"), "Dis_ID")
        .groupBy("type_id", "cleared_by")
        .agg(F.count_distinct("Dis_ID").alias("calls"))
    )
    per_type = Window.partitionBy("type_id")
    return counts.withColumn("share", F.col("calls") / F.sum("calls").over(per_type))


def repeat_addresses(spark: SparkSession, base: str, top: int = 100) -> DataFrame:
    """The ``top`` call addresses by distinct calls, ranked by calls then key."""
    calls = read_table(spark, base, CALLS).select(clean("LAddress").alias("t"), "Dis_ID").filter("t is not null")
    counts = calls.select(address_key("t").alias("address_key"), "Dis_ID").groupBy("address_key").agg(
        F.count_distinct("Dis_ID").alias("calls"))
    ranked = counts.orderBy(F.col("calls").desc(), F.col("address_key").asc()).limit(top)
    return ranked.select(F.row_number().over(Window.orderBy(F.col("calls").desc(), F.col("address_key").asc())).alias("rank"),
                         "address_key", "calls").select(F.col("rank").cast("int"), "address_key", "calls")


# DuckDB statements over the same Parquet tables that state these jobs' results independently.
CALL_TYPE_OUTCOMES_SQL = r"""
WITH newest AS (SELECT Dis_ID, TYPE_ID AS t, ClearedBy AS c FROM dispatch_calls
                QUALIFY row_number() OVER (PARTITION BY Dis_ID ORDER BY upsize_ts DESC) = 1),
     counts AS (SELECT regexp_replace(t, '^\s+|\s+$', '', 'g') AS type_id,
                       nullif(regexp_replace(c, '^\s+|\s+$', '', 'g'), '') AS cleared_by,
                       count(DISTINCT Dis_ID) AS calls
                FROM newest GROUP BY 1, 2)
SELECT type_id, cleared_by, calls, calls::DOUBLE / sum(calls) OVER (PARTITION BY type_id) AS share FROM counts
"""

UNIT_RESPONSE_TIMES_SQL = r"""
WITH u AS (SELECT DISTINCT ON (Dispatch_Type_ID) * FROM dispatch_units),
t AS (SELECT upper(nullif(regexp_replace(Unit, '^\s+|\s+$', '', 'g'), '')) AS unit,
             coalesce(try_strptime(regexp_replace(TimeDisp, '^\s+|\s+$', '', 'g'), '%Y-%m-%d %H:%M:%S.%f'),
                      try_strptime(regexp_replace(TimeDisp, '^\s+|\s+$', '', 'g'), '%Y-%m-%d %H:%M:%S')) AS d,
             coalesce(try_strptime(regexp_replace(TimeArr, '^\s+|\s+$', '', 'g'), '%Y-%m-%d %H:%M:%S.%f'),
                      try_strptime(regexp_replace(TimeArr, '^\s+|\s+$', '', 'g'), '%Y-%m-%d %H:%M:%S')) AS a
      FROM u),
r AS (SELECT unit, CASE WHEN a >= d THEN epoch(a) - epoch(d) END AS s FROM t)
SELECT unit, count(*) AS assignments, count(s) AS responded, avg(s) AS mean_response_s, max(s)::DOUBLE AS max_response_s
FROM r GROUP BY unit
"""

OFFICER_WORKLOAD_SQL = r"""
WITH u AS (SELECT DISTINCT ON (Dispatch_Type_ID) * FROM dispatch_units),
t AS (SELECT nullif(regexp_replace(regexp_replace(regexp_replace(OfficerID, '^\s+|\s+$', '', 'g'), '^[xX]_', ''), '^\s+|\s+$', '', 'g'), '') AS officer_id,
             Dis_ID, Dispatch_Type_ID,
             coalesce(try_strptime(regexp_replace(TimeDisp, '^\s+|\s+$', '', 'g'), '%Y-%m-%d %H:%M:%S.%f'),
                      try_strptime(regexp_replace(TimeDisp, '^\s+|\s+$', '', 'g'), '%Y-%m-%d %H:%M:%S')) AS d,
             coalesce(try_strptime(regexp_replace(TimeComp, '^\s+|\s+$', '', 'g'), '%Y-%m-%d %H:%M:%S.%f'),
                      try_strptime(regexp_replace(TimeComp, '^\s+|\s+$', '', 'g'), '%Y-%m-%d %H:%M:%S')) AS c
      FROM u)
SELECT officer_id, count(DISTINCT Dis_ID) AS calls, count(DISTINCT Dispatch_Type_ID) AS assignments,
       coalesce(sum(CASE WHEN c >= d THEN (epoch(c) - epoch(d)) / 3600.0 END), 0.0) AS busy_hours
FROM t WHERE officer_id IS NOT NULL GROUP BY officer_id
"""

CALL_VOLUME_BY_ZONE_DAY_SQL = r"""
WITH n AS (SELECT * FROM dispatch_calls QUALIFY row_number() OVER (PARTITION BY Dis_ID ORDER BY upsize_ts DESC) = 1),
t AS (SELECT nullif(regexp_replace(ZONE_ID, '^\s+|\s+$', '', 'g'), '') AS zone_id, Dis_ID,
             CAST(coalesce(try_strptime(regexp_replace(CFS_DateTimeJanet, '^\s+|\s+$', '', 'g'), '%Y-%m-%d %H:%M:%S.%f'),
                           try_strptime(regexp_replace(CFS_DateTimeJanet, '^\s+|\s+$', '', 'g'), '%Y-%m-%d %H:%M:%S')) AS DATE) AS day
      FROM n)
SELECT zone_id, day, count(DISTINCT Dis_ID) AS calls FROM t WHERE day IS NOT NULL GROUP BY zone_id, day
"""
