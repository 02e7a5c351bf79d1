"""Jail bookings and charges: typed times, names, measures, officer roles, summaries and graphs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions import dates, numbers
from blotter.functions.names import last_first_all_middles, last_first_one_middle, suffixes, without_suffixes
from blotter.functions.text import clean, strip
from blotter.operators.conform import Declared, conform
from blotter.operators.followups import with_followed
from blotter.operators.graph import EdgeSet, EntitySet, Graph, build_edge_set, build_entity_set, write_graph
from blotter.session import new_run_dir, use_utc
from blotter.sources.files import read_table

BOOKINGS, CHARGES = "jail_bookings", "jail_charges"

# Officer roles on a booking: role name, officer id column, surname column.
OFFICER_ROLES = (
    ("arresting", "ArrestOfficerID", "AO"),
    ("search", "SearchOfficerID", "Search_Officer"),
    ("release", "RelOfficerID", "Rel_Officer"),
    ("transport", "TranspOfficerID", "Transp_Officer"),
)

BOOKING_DATES = {
    "booked_in": ("Date_In", dates.JAIL_LAYOUTS),
    "released": ("Date_Out", dates.JAIL_LAYOUTS),
    "dob": ("DOB", dates.JAIL_LAYOUTS),
}


def bookings(spark: SparkSession, base: str) -> DataFrame:
    """One row per Jail_ID (repeated rows are copies)."""
    return read_table(spark, base, BOOKINGS).dropDuplicates(["Jail_ID"])


def with_booking_times(df: DataFrame) -> DataFrame:
    """Add booked_in, released (timestamps without zone), birth_date and stay_hours, each parsed once."""
    staged = dates.with_walls(df, BOOKING_DATES, placeholders=dates.JAIL_PLACEHOLDERS)
    typed = staged.withColumns({
        "booked_in": dates.to_ntz(F.col("booked_in")),
        "released": dates.to_ntz(F.col("released")),
        "birth_date": F.to_date("dob"),
    })
    stay = F.when(F.col("released") >= F.col("booked_in"), dates.hours_between(F.col("released"), F.col("booked_in")))
    return typed.withColumn("stay_hours", stay)


def booking_times(spark: SparkSession, base: str) -> DataFrame:
    """Booking in and out times, birth date and length of stay, one row per booking."""
    use_utc(spark)
    return with_booking_times(bookings(spark, base)).select("Jail_ID", "booked_in", "released", "birth_date", "stay_hours")


def stay_quantiles(spark: SparkSession, base: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile stay per arresting agency.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    map-side; an accuracy of 10,000 bounds the rank error at 0.01% of each group.
    """
    use_utc(spark)
    stays = with_booking_times(bookings(spark, base)).filter("stay_hours is not null")
    return (
        stays.select(clean("Arrest_Agency").alias("agency"), "stay_hours")
        .groupBy("agency")
        .agg(F.count(F.lit(1)).alias("stays"),
             F.percentile_approx("stay_hours", [0.5, 0.9], accuracy).alias("q"))
        .select("agency", "stays", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


def frequent_subjects(spark: SparkSession, base: str, top: int = 20) -> DataFrame:
    """The ``top`` subjects by distinct bookings, ties by subject, with their first booking time."""
    use_utc(spark)
    df = with_booking_times(read_table(spark, base, BOOKINGS))
    per = (df.select(clean("MNI_No").alias("subject"), "Jail_ID", "booked_in").filter("subject is not null")
           .groupBy("subject").agg(F.count_distinct("Jail_ID").alias("bookings"), F.min("booked_in").alias("first_booked")))
    order = [F.col("bookings").desc(), F.col("subject").asc()]
    best = per.orderBy(*order).limit(top)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "subject", "bookings",
                       "first_booked")


def jail_population_daily(spark: SparkSession, base: str, first: dt.date = dt.date(2015, 1, 1),
                          last: dt.date = dt.date(2017, 12, 31)) -> DataFrame:
    """People in custody at the end of each day from ``first`` to ``last``, days with none included.

    Each booking contributes +1 on the day it starts and -1 on the day after it
    ends; a running sum over the day calendar gives the count. Work grows with
    bookings plus days, never bookings times days.
    """
    use_utc(spark)
    df = with_booking_times(bookings(spark, base)).filter("booked_in is not null")
    # A booking counts at the end of day d when date(booked_in) <= d < date(released).
    start_day = F.to_date("booked_in")
    stop_day = F.to_date("released")
    counted = df.select(start_day.alias("start"), stop_day.alias("stop")).filter("stop is null or stop > start")
    lo, hi = F.lit(first), F.lit(last)
    events = counted.select(F.greatest("start", lo).alias("day"), F.lit(1).alias("delta")).unionByName(
        counted.filter("stop is not null").select(F.greatest("stop", lo).alias("day"), F.lit(-1).alias("delta")))
    deltas = events.filter(F.col("day") <= hi).groupBy("day").agg(F.sum("delta").alias("delta"))
    calendar = spark.range(1).select(F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 DAY"))).alias("day"))
    # The calendar is one row per day, so the running sum's single ordered window stays small.
    running = F.sum(F.coalesce("delta", F.lit(0))).over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0))
    return calendar.join(deltas, "day", "left").select("day", running.cast("long").alias("in_custody"))


def _name_table(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, BOOKINGS).select(strip("JName").alias("name")).filter("name is not null").distinct()


def jail_name_parts(spark: SparkSession, base: str) -> DataFrame:
    """'LAST, FIRST MIDDLE' names split keeping one middle word."""
    return _name_table(spark, base).withColumn("p", last_first_one_middle("name")).select(
        "name", "p.first_name", "p.middle_name", "p.last_name")


def jail_name_all_middles(spark: SparkSession, base: str) -> DataFrame:
    """'LAST, FIRST MIDDLE…' names split with every later word a middle name."""
    return _name_table(spark, base).withColumn("p", last_first_all_middles("name")).select(
        "name", "p.first_name", "p.middle_name", "p.last_name")


def jail_name_suffixes(spark: SparkSession, base: str) -> DataFrame:
    """Names with generational suffixes moved into their own sorted set before splitting."""
    staged = _name_table(spark, base).withColumns({"suffixes": suffixes("name"), "rest": without_suffixes("name")})
    return staged.withColumn("p", last_first_all_middles("rest")).select(
        "name", "p.first_name", "p.middle_name", "p.last_name", "suffixes")


def standardize_measures(spark: SparkSession, base: str) -> DataFrame:
    """Packed heights (510 is 5 ft 10 in) in inches and weights in pounds, per distinct pair."""
    pairs = read_table(spark, base, BOOKINGS).select("OHeight", "OWeight").distinct()
    h = strip("OHeight")
    inches = (F.when(h.rlike("^[0-9]{3,}$"), F.substring(h, 1, 1).cast("int") * 12 + F.substring(h, 2, 1 << 20).try_cast("int"))
              .when(h.rlike("^[0-9]{1,2}$"), h.cast("int")))
    return pairs.select("OHeight", "OWeight", inches.alias("height_in"), numbers.strict_int("OWeight").alias("weight_lb"))


def booking_officer_roles(spark: SparkSession, base: str) -> DataFrame:
    """Each officer who acted on a booking, one row per (booking, role, officer), from one scan."""
    df = read_table(spark, base, BOOKINGS)
    roles = F.array(*[F.struct(F.lit(r).alias("role"), clean(i).alias("officer_id"), clean(n).alias("surname"))
                      for r, i, n in OFFICER_ROLES])
    return (
        df.select("Jail_ID", F.inline(roles))
        .filter("officer_id is not null")
        .groupBy("Jail_ID", "role", "officer_id")
        .agg(F.sort_array(F.collect_set("surname")).alias("officer_names"))
    )


def booking_charge_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per booking: charge count, felony flag, total bond and longest sentence; bookings without charges included."""
    books = read_table(spark, base, BOOKINGS).select("Jail_ID").distinct()
    charges = read_table(spark, base, CHARGES).select(
        "Jail_ID", (strip("Severity") == "F").alias("f"), numbers.strict_long("Bond").alias("b"),
        numbers.strict_int("SentenceDays").alias("s"))
    per = charges.groupBy("Jail_ID").agg(F.count(F.lit(1)).alias("charges"), F.max("f").alias("felony"),
                                         F.sum("b").alias("total_bond"), F.max("s").alias("max_sentence_days"))
    return books.join(per, "Jail_ID", "left").select(
        "Jail_ID", F.coalesce("charges", F.lit(0)).cast("long").alias("charges"),
        F.coalesce("felony", F.lit(False)).alias("felony"), F.coalesce("total_bond", F.lit(0)).cast("long").alias("total_bond"),
        "max_sentence_days")


# Declared types of jail charge fields; dates are day-month-name-year.
CHARGE_TYPES = {
    "Bond": Declared("int"),
    "NoCounts": Declared("int"),
    "SentenceDays": Declared("int"),
    "SentenceHrs": Declared("int"),
    "GTDays": Declared("int"),
    "TSrvdDays": Declared("int"),
    "GTPct": Declared("double"),
    "Start_Date": Declared("date", ("dd-MMM-yy",)),
    "Release_Date": Declared("date", ("dd-MMM-yy",)),
    "Off_Date": Declared("date", ("dd-MMM-yy",), notes={"description": "date of the offence"}),
    "Warr_No": Declared("string", pii=True),
}


def conform_types(spark: SparkSession, base: str) -> DataFrame:
    """Cast jail charge text to declared types; write the typed table and the rejects; return the rejects."""
    use_utc(spark)
    df = read_table(spark, base, CHARGES)
    typed, rejects = conform(df, CHARGE_TYPES, row_ref="ID", source=CHARGES, target="charge")
    root = new_run_dir(spark, "conform_types")
    typed.write.parquet(f"{root}/typed")
    rejects.write.parquet(f"{root}/rejects")
    return spark.read.parquet(f"{root}/rejects").select(
        F.col("row_ref").cast("long").alias("ID"), F.col("property").alias("column"), "raw", "reason")


def _subject() -> EntitySet:
    return EntitySet("subject", key={"mni": clean("MNI_No")}, props={"names": strip("JName"), "birth_date": F.col("birth_date")})


def _officers() -> list[EntitySet]:
    return [EntitySet("officer", key={"officer_id": clean(i)}, props={"surname": clean(n)}) for _, i, n in OFFICER_ROLES]


def booking_set():
    return EntitySet("booking", key={"jail_id": F.col("Jail_ID")},
                        props={"booked_in": F.col("booked_in"), "released": F.col("released"),
                               "arrest_agency": clean("Arrest_Agency"), "arrest_no": clean("Arrest_No")})
def jail_record_set():
    return EntitySet("jail_record", key={"jail_record_id": F.col("JailRecordId")})


def booking_graph(df: DataFrame) -> Graph:
    """Subjects, officers, bookings and jail records with interacted-with, booked-in and details-of edges.

    ``df`` is the booking extract with booking times. All four officer roles come
    from a single scan of the extract.
    """
    subject = _subject()
    officers = _officers()
    interacted = [EdgeSet("interacted_with", subject, o, key={"role": F.lit(r)}) for o, (r, _, _) in zip(officers, OFFICER_ROLES)]
    return Graph(
        entities={
            "subject": build_entity_set([(df, [subject])]),
            "officer": build_entity_set([(df, officers)]),
            "booking": build_entity_set([(df, [booking_set()])]),
            "jail_record": build_entity_set([(df, [jail_record_set()])]),
        },
        edges={
            "interacted_with": build_edge_set([(df, interacted)]),
            "booked_in": build_edge_set([(df, [EdgeSet("booked_in", subject, booking_set())])]),
            "details_of": build_edge_set([(df, [EdgeSet("details_of", jail_record_set(), booking_set())])]),
        },
    )


def jail_booking_graph(spark: SparkSession, base: str) -> DataFrame:
    """Build and write the booking graph; one row per written set with its distinct ids."""
    use_utc(spark)
    df = with_booking_times(read_table(spark, base, BOOKINGS))
    root = new_run_dir(spark, "jail_booking_graph")
    return write_graph(spark, booking_graph(df), root)


def _part(c: str) -> Column:
    return strip(F.col(c).cast("string"))


OFFENCE_KEY = ("Off_Date", "ReasonHeld", "Warr_No", "State", "Local", "Severity")
SENTENCE_KEY = ("Concurrent", "SexOff", "TSrvdDays", "TSrvdHrs", "TSrvdMins", "ConsecWith", "NoCounts", "SentenceDays",
                "SentenceHrs", "GTDays", "GTHrs", "GTMins", "GTPct", "EntryDate", "Probation")


def charge_graph(charges: DataFrame) -> Graph:
    """Offences, charges and sentences from jail charge rows, with offence-of, sentence-of and charge-in edges.

    Offences and sentences are keyed by all their fields; a null part is a valid
    part, and a wholly null key gives no entity and no edge.
    """
    def part(c):
        if c == "EntryDate":
            return F.date_format(F.col(c), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        return F.nullif(_part(c), F.lit(""))

    offence = EntitySet("offence", key={c.lower(): part(c) for c in OFFENCE_KEY})
    sentence = EntitySet("sentence", key={c.lower(): part(c) for c in SENTENCE_KEY})
    charge = EntitySet("charge", key={"charge_id": F.col("ID")},
                       props={"charge": clean("Charge"), "court": clean("Court"), "ncic": clean("NCIC")})
    booking = EntitySet("booking", key={"jail_id": F.col("Jail_ID")})
    return Graph(
        entities={
            "offence": build_entity_set([(charges, [offence])]),
            "charge": build_entity_set([(charges, [charge])]),
            "sentence": build_entity_set([(charges, [sentence])]),
        },
        edges={
            "offence_of": build_edge_set([(charges, [EdgeSet("offence_of", offence, charge)])]),
            "sentence_of": build_edge_set([(charges, [EdgeSet("sentence_of", charge, sentence)])]),
            "charge_in": build_edge_set([(charges, [EdgeSet("charge_in", charge, booking)])]),
        },
    )


def charge_sentence_graph(spark: SparkSession, base: str) -> DataFrame:
    """Charge, offence and sentence sets merged into the booking graph's current snapshot.

    The booking graph is published first; the charge sets are then added in merge
    mode, leaving the booking sets' snapshots untouched. charge_in edges whose
    booking is absent from the booking set are counted as missing endpoints.
    """
    from blotter.operators.sync import SnapshotStore

    use_utc(spark)
    root = new_run_dir(spark, "charge_sentence_graph")
    store = SnapshotStore(spark, root)
    books = with_booking_times(read_table(spark, base, BOOKINGS))
    bg = booking_graph(books)
    store.publish({n: (k, d, _keys(k, n)) for n, k, d in bg.sets()})
    cg = charge_graph(read_table(spark, base, CHARGES))
    store.publish({n: (k, d, _keys(k, n)) for n, k, d in cg.sets()}, mode={n: "merge" for n, _, _ in cg.sets()})
    booking_ids = store.current("booking").select(F.col("entity_id").alias("dst_id"))
    out = []
    for name, kind, _ in cg.sets():
        cur = store.current(name)
        rows = cur.agg(F.count(F.lit(1)).alias("rows"))
        if name == "charge_in":
            miss = cur.join(booking_ids, "dst_id", "left_anti").agg(F.count(F.lit(1)).alias("m"))
            rows = rows.join(miss, how="inner")
        else:
            rows = rows.withColumn("m", F.lit(0).cast("long"))
        out.append(rows.select(F.lit(name).alias("set_name"), F.lit(kind).alias("kind"), "rows",
                               F.col("m").alias("missing_endpoints")))
    result = out[0]
    for o in out[1:]:
        result = result.unionByName(o)
    return result


_KEYS = {
    "subject": ["mni"], "officer": ["officer_id"], "booking": ["jail_id"], "jail_record": ["jail_record_id"],
    "offence": [c.lower() for c in OFFENCE_KEY], "sentence": [c.lower() for c in SENTENCE_KEY], "charge": ["charge_id"],
    "interacted_with": ["role"],
}


def _keys(kind: str, name: str) -> list[str]:
    return _KEYS.get(name, [])


def graph_snapshot_sync(spark: SparkSession, base: str, split: dt.date = dt.date(2017, 1, 1), mode: str = "merge") -> DataFrame:
    """Subjects built from two loads: snapshot 1 from bookings before ``split``, snapshot 2 merges the rest.

    In merge mode the result equals one build over the whole table; replace mode
    would keep only the second load's subjects. Re-applying the second load
    changes nothing.
    """
    from blotter.operators.sync import SnapshotStore

    use_utc(spark)
    df = with_booking_times(read_table(spark, base, BOOKINGS))
    early = F.coalesce(F.col("booked_in") < F.lit(split).cast("timestamp_ntz"), F.lit(False))
    subject = EntitySet("subject", key={"MNI_No": clean("MNI_No")}, props={"names": clean("JName")})
    store = SnapshotStore(spark, new_run_dir(spark, "graph_snapshot_sync"))
    store.publish({"subject": ("entity", build_entity_set([(df.filter(early), [subject])]), ["MNI_No"])}, batch_id=0)
    load_b = build_entity_set([(df.filter(~early), [subject])])
    store.publish({"subject": ("entity", load_b, ["MNI_No"])}, mode={"subject": mode}, batch_id=1)
    return store.current("subject").select("MNI_No", "names")


FOLLOW_UP = 365 * 24 * 3600 * 10**6  # microseconds


def rebooking_rates(spark: SparkSession, base: str) -> DataFrame:
    """Share of releases after which the same person is booked again within 365 days, per year of release.

    Releases so late that the table doesn't cover their 365 days are left out.
    """
    use_utc(spark)
    times = with_booking_times(bookings(spark, base)).select(clean("MNI_No").alias("mni"), "booked_in", "released", *(F.unix_micros(F.col(c).cast("timestamp")).alias(n) for c, n in (("booked_in", "start"), ("released", "end"))))
    latest = times.agg(F.max("start")).first()[0] or 0
    known = times.where("mni is not null and start is not null")
    out = known.where((F.col("end") >= F.col("start")) & (F.col("end") <= latest - FOLLOW_UP)).select("mni", F.col("end").alias("at"), F.year("released").alias("year"))
    followed = with_followed(out, known.select("mni", F.col("start").alias("at")), ["mni"], FOLLOW_UP, "again")
    rates = followed.groupBy("year").agg(F.count(F.lit(1)).alias("releases"), F.count_if("again").alias("rebooked"))
    return rates.withColumn("rate", F.col("rebooked") / F.col("releases"))


# DuckDB statements over the same Parquet tables that state these jobs' results independently.
BOOKING_OFFICER_ROLES_SQL = r"""
WITH r AS (
  SELECT Jail_ID, 'arresting' AS role, ArrestOfficerID AS i, AO AS n FROM jail_bookings
  UNION ALL SELECT Jail_ID, 'search', SearchOfficerID, Search_Officer FROM jail_bookings
  UNION ALL SELECT Jail_ID, 'release', RelOfficerID, Rel_Officer FROM jail_bookings
  UNION ALL SELECT Jail_ID, 'transport', TranspOfficerID, Transp_Officer FROM jail_bookings),
c AS (SELECT Jail_ID, role, nullif(regexp_replace(i, '^\s+|\s+$', '', 'g'), '') AS officer_id,
             nullif(regexp_replace(n, '^\s+|\s+$', '', 'g'), '') AS surname FROM r)
SELECT Jail_ID, role, officer_id, list_sort(list_distinct(list_filter(list(surname), lambda x: x IS NOT NULL))) AS officer_names
FROM c WHERE officer_id IS NOT NULL GROUP BY Jail_ID, role, officer_id
"""

BOOKING_CHARGE_SUMMARY_SQL = r"""
WITH b AS (SELECT DISTINCT Jail_ID FROM jail_bookings),
c AS (SELECT Jail_ID, count(*) AS charges,
             bool_or(regexp_replace(Severity, '^\s+|\s+$', '', 'g') = 'F') AS felony,
             sum(CASE WHEN regexp_matches(regexp_replace(Bond, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$')
                      THEN TRY_CAST(regexp_replace(Bond, '^\s+|\s+$', '', 'g') AS BIGINT) END) AS total_bond,
             max(CASE WHEN regexp_matches(regexp_replace(SentenceDays, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$')
                      THEN TRY_CAST(regexp_replace(SentenceDays, '^\s+|\s+$', '', 'g') AS INTEGER) END) AS max_sentence_days
      FROM jail_charges GROUP BY Jail_ID)
SELECT b.Jail_ID, coalesce(charges, 0) AS charges, coalesce(felony, false) AS felony,
       coalesce(total_bond, 0)::BIGINT AS total_bond, max_sentence_days
FROM b LEFT JOIN c USING (Jail_ID)
"""

JAIL_NAME_ALL_MIDDLES_SQL = r"""
WITH n AS (SELECT DISTINCT regexp_replace(JName, '^\s+|\s+$', '', 'g') AS name FROM jail_bookings WHERE JName IS NOT NULL),
p AS (SELECT name, contains(name, ',') AS has, regexp_replace(split_part(name, ',', 1), '^\s+|\s+$', '', 'g') AS last,
             regexp_replace(substr(name, strpos(name, ',') + 1), '^\s+|\s+$', '', 'g') AS rest FROM n),
w AS (SELECT *, CASE WHEN rest = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(rest, '\s+') END AS ws FROM p)
SELECT name, CASE WHEN has THEN ws[1] END AS first_name,
       CASE WHEN has AND len(ws) > 1 THEN array_to_string(ws[2:], ' ') END AS middle_name,
       CASE WHEN has THEN last ELSE name END AS last_name
FROM w
"""
