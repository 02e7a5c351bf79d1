"""People across sources: person-number links, exact identity resolution, integrity checks and a match model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions import dates
from blotter.functions.names import free_text_parts, match_name
from blotter.functions.text import clean, clean_collapsed, clean_upper, strip
from blotter.operators.components import component_labels
from blotter.operators.joins import salted_join
from blotter.operators.order import numbered
from blotter.plans import agency as agency_jobs
from blotter.plans import jail as jail_jobs
from blotter.plans.dispatch_common import wall
from blotter.session import new_run_dir, use_utc, written
from blotter.sources.files import read_table


def person_cross_source_links(spark: SparkSession, base: str) -> DataFrame:
    """Per person number: distinct calls, bookings and photos mentioning it, and how many sources do."""
    persons = read_table(spark, base, "dispatch_persons").select(
        clean("MNI_No").alias("mni"), F.col("Dis_ID").alias("call"), F.lit(None).cast("long").alias("booking"),
        F.lit(None).cast("string").alias("photo"))
    books = read_table(spark, base, "jail_bookings").select(
        clean("MNI_No").alias("mni"), F.lit(None).cast("long").alias("call"), F.col("Jail_ID").alias("booking"),
        F.lit(None).cast("string").alias("photo"))
    photos = read_table(spark, base, "photo_index").select(
        clean("Index_ID").alias("mni"), F.lit(None).cast("long").alias("call"), F.lit(None).cast("long").alias("booking"),
        clean("Image_ID").alias("photo"))
    per = (persons.unionByName(books).unionByName(photos).filter("mni is not null").groupBy("mni")
           .agg(F.count_distinct("call").alias("calls"), F.count_distinct("booking").alias("bookings"),
                F.count_distinct("photo").alias("photos")))
    sources = sum(F.when(F.col(c) > 0, 1).otherwise(0) for c in ("calls", "bookings", "photos"))
    return per.withColumn("sources", sources.cast("int"))


def jail_match_keys(df: DataFrame, *others: str | Column) -> DataFrame:
    """(mni, last, first, birth_date) and other columns of booking rows, names normalised for matching."""
    name = strip("JName")
    last = match_name(F.substring_index(name, ",", 1))
    after = F.regexp_extract(name, r"(?s)^[^,]*,(.*)$", 1)
    first = F.upper(F.get(F.split(strip(after), r"\s+"), 0))
    return df.select(clean("MNI_No").alias("mni"), last.alias("last"), F.nullif(first, F.lit("")).alias("first"),
                     F.col("birth_date"), *others)


def dispatch_match_keys(df: DataFrame) -> DataFrame:
    """(mni, last, first, birth_date) of dispatch person rows, names normalised for matching; organisations have none."""
    named = df.withColumn("__name", free_text_parts("OName"))
    return named.select(clean("MNI_No").alias("mni"), match_name("__name.last_name").alias("last"), F.upper("__name.first_name").alias("first"),
                        dates.parse_date("DOB", dates.DISPATCH_DOB_LAYOUTS).alias("birth_date"))


def agency_match_keys(df: DataFrame, *others: str | Column) -> DataFrame:
    """(agency, local_id, last, first, birth_date) and other columns of arrest rows, names normalised for matching."""
    first = F.upper(F.regexp_replace(strip("SuspectFirstName"), r"\s+", " "))
    return df.select(agency_jobs.agency().alias("agency"), agency_jobs.local_id().alias("local_id"),
                     match_name("SuspectLastName").alias("last"), F.nullif(first, F.lit("")).alias("first"),
                     F.col("birth_date"), *others)


def person_resolution(spark: SparkSession, base: str) -> DataFrame:
    """Jail subjects linked to agency suspects sharing surname, first name and birth date.

    An equi-join on the full match key: both sides shuffle on it, and each key's
    matches are the product of its (small) sets of distinct ids on each side.
    """
    use_utc(spark)
    jail = jail_match_keys(jail_jobs.with_booking_times(read_table(spark, base, "jail_bookings")))
    agency = agency_match_keys(agency_jobs.with_dates(read_table(spark, base, "agency_arrests")))
    key = ["last", "first", "birth_date"]
    j = jail.filter("mni is not null and last is not null and first is not null and birth_date is not null").select("mni", *key).distinct()
    a = agency.filter("local_id is not null and last is not null and first is not null and birth_date is not null").select(
        "agency", "local_id", *key).distinct()
    return j.join(a, key).select("mni", "agency", "local_id").distinct()


def link_review_scores(spark: SparkSession, base: str) -> DataFrame:
    """Per police agency, how well links by name and birth date between jail and dispatch agree with the person numbers of both.

    Linked pairs of numbers are counted without being listed, so a name that very many people share
    costs no more than its rows. Only pairs in which both numbers go by several names, and so could
    meet twice, are listed to count them once.
    """
    use_utc(spark)
    folder = new_run_dir(spark, "link_review_scores")
    key = F.when(F.col("last").isNotNull() & F.col("first").isNotNull() & F.col("birth_date").isNotNull(), F.to_json(F.array("last", "first", F.col("birth_date").cast("string"))))
    agency = F.coalesce(clean_upper("Arrest_Agency"), F.lit("")).alias("agency")  # blank until the end, so that it joins
    jail = jail_match_keys(jail_jobs.with_booking_times(read_table(spark, base, "jail_bookings")), agency)
    jail = written(jail.where("mni is not null").select("agency", "mni", key.alias("key")).distinct(), f"{folder}/jail")
    dispatch = dispatch_match_keys(read_table(spark, base, "dispatch_persons"))
    dispatch = written(dispatch.where("mni is not null").select("mni", key.alias("key")).distinct(), f"{folder}/dispatch")

    def with_names(rows: DataFrame, *number: str) -> DataFrame:
        rows = rows.where("key is not null")
        return rows.join(rows.groupBy(*number).agg((F.count(F.lit(1)) > 1).alias("several")), list(number))

    left, right = with_names(jail, "agency", "mni"), with_names(dispatch, "mni")
    several = F.count_if("several")
    ours = left.groupBy("agency", "key").agg(F.count(F.lit(1)).alias("ours"), several.alias("our_several"))
    theirs = right.groupBy("key").agg(F.count(F.lit(1)).alias("theirs"), several.alias("their_several"))
    once = ours.join(theirs, "key").groupBy("agency").agg(F.sum(F.col("ours") * F.col("theirs") - F.col("our_several") * F.col("their_several")).alias("linked"))
    twice = left.where("several").join(right.where("several").select("key", F.col("mni").alias("other")), "key").select("agency", "mni", "other").distinct()
    linked = once.union(twice.groupBy("agency").agg(F.count(F.lit(1)))).groupBy("agency").agg(F.sum("linked").alias("linked"))

    people = jail.select("agency", "mni").distinct().join(dispatch.select("mni").distinct(), "mni", "left_semi").groupBy("agency").agg(F.count(F.lit(1)).alias("people"))
    correct = jail.join(dispatch, ["mni", "key"], "left_semi").select("agency", "mni").distinct().groupBy("agency").agg(F.count(F.lit(1)).alias("correct"))
    scores = jail.select("agency").distinct()
    for counts in (people, linked, correct):
        scores = scores.join(counts, "agency", "left")
    scores = scores.na.fill(0, ["people", "linked", "correct"])
    return scores.select(
        F.nullif("agency", F.lit("")).alias("agency"), "people", "linked", "correct", (F.col("people") - F.col("correct")).alias("missed"),
        F.try_divide("correct", "linked").alias("precision"), F.try_divide("correct", "people").alias("recall"))


def person_timeline(spark: SparkSession, base: str) -> DataFrame:
    """Every dated call, booking and release of each numbered person, in order, with the hours since the one before."""
    use_utc(spark)
    calls = read_table(spark, base, "dispatch_calls").groupBy("Dis_ID").agg(F.min(wall("CFS_DateTimeJanet")).alias("at"))
    named = read_table(spark, base, "dispatch_persons").select(clean("MNI_No").alias("mni"), "Dis_ID").distinct()
    called = named.join(calls, "Dis_ID").select("mni", F.lit("call").alias("kind"), F.col("Dis_ID").alias("ref"), dates.to_ntz(F.col("at")).alias("at"))
    stays = jail_jobs.with_booking_times(read_table(spark, base, "jail_bookings"))
    moments = F.array(*(F.struct(F.lit(kind).alias("kind"), F.col("Jail_ID").alias("ref"), F.col(c).alias("at")) for kind, c in (("booked", "booked_in"), ("released", "released"))))
    events = called.union(stays.select(clean("MNI_No").alias("mni"), F.inline(moments))).where("mni is not null and at is not null").distinct()
    folder = new_run_dir(spark, "person_timeline")
    placed = written(numbered(events, "mni", ["at", "kind", "ref"], f"{folder}/events", "nth").withColumn("nth", F.col("nth").cast("long")), f"{folder}/placed")
    before = placed.select("mni", (F.col("nth") + 1).alias("nth"), F.col("at").alias("before"))
    gap = dates.hours_between(F.col("at"), F.col("before")).alias("gap_hours")
    return placed.join(before, ["mni", "nth"], "left").select("mni", "kind", "ref", "at", "nth", gap)


def source_people(source: str, rows: DataFrame, person: str, ssn: str | None, last: str, first: str, birth: str, layout: str) -> DataFrame:
    """(source, source_id, traits) for each row with an id; traits are the number and the name with birth date that link people."""
    number = F.regexp_replace(F.col(ssn) if ssn else F.lit(None).cast("string"), r"[-\s]", "")
    number = F.when(number.rlike("^[0-9]{9}$"), F.concat(F.lit("~ssn:"), number))
    born = dates.parse_date(strip(birth), (layout,))
    name = [F.upper(clean_collapsed(c)) for c in (last, first)]
    named = F.when(name[0].isNotNull() & name[1].isNotNull() & born.isNotNull(), F.concat(F.lit("~name:"), F.to_json(F.array(*name, born.cast("string")))))
    made = rows.select(F.lit(source).alias("source"), clean(person).alias("source_id"), F.array_compact(F.array(number, named)).alias("traits"))
    return made.where("source_id is not null")


def master_person_index(spark: SparkSession, base: str) -> DataFrame:
    """One entry for each real person of the justice, county jail and health extracts, and the source people who belong to it.

    People who share a social security number, or name and birth date, are the same, and so are those
    whom a chain of such links joins. Everyone with a trait is linked to the first person who has it, so
    one that many people share costs an edge for each of them, not for each pair, and others cost none.
    """
    use_utc(spark)
    county = read_table(spark, base, "police_files").where("county_bookings is not null").select("county_bookings.*")
    name = "LastName", "FirstName", "BirthDate"
    people = (
        source_people("justice", read_table(spark, base, "justice_records"), "SubjectIdentification", "SocialSecurityNumber", *name, "M/d/yyyy")
        .union(source_people("county", county, "insno_a", "ssno", "l_name", "f_name", "dt_ob", "M/d/yy"))
        .union(source_people("health", read_table(spark, base, "health_visits"), "SubjectIdentification", None, *name, "yyyy-MM-dd"))
    )
    folder = new_run_dir(spark, "master_person_index")
    node = F.concat_ws(":", "source", "source_id")
    links = written(people.select("source", "source_id", node.alias("src"), F.explode_outer("traits").alias("trait")).distinct(), f"{folder}/links")
    held = links.where("trait is not null").select("src", "trait")
    firsts = held.groupBy("trait").agg(F.min("src").alias("dst"), F.count(F.lit(1)).alias("people")).where("people > 1").drop("people")
    labels = component_labels(salted_join(held, firsts, "trait", "inner"))
    persons = links.select("source", "source_id", "src").distinct().join(labels.withColumnRenamed("node", "src"), "src", "left")
    persons = written(persons.select("source", "source_id", F.coalesce("label", "src").alias("master")), f"{folder}/persons")
    sizes = persons.groupBy("master").agg(F.count(F.lit(1)).alias("members"))
    master = F.split("master", ":", 2)
    return salted_join(persons, sizes, "master").select("source", "source_id", master[0].alias("master_source"), master[1].alias("master_id"), "members")


def edge_rule_check(spark: SparkSession, base: str) -> DataFrame:
    """Child rows whose parent entity is missing, per parent-child rule and missing id."""
    calls = read_table(spark, base, "dispatch_calls").select(F.col("Dis_ID").alias("id")).distinct()
    books = read_table(spark, base, "jail_bookings").select(F.col("Jail_ID").alias("id")).distinct()
    defendants = read_table(spark, base, "court_defendants").select(clean("ATN").alias("id")).filter("id is not null").distinct()

    def orphans(rule, child, parent):
        return (child.filter("id is not null").join(parent, "id", "left_anti")
                .groupBy("id").agg(F.count(F.lit(1)).alias("rows"))
                .select(F.lit(rule).alias("rule"), F.col("id").cast("string").alias("missing_id"), "rows"))

    return (orphans("units_call", read_table(spark, base, "dispatch_units").select(F.col("Dis_ID").alias("id")), calls)
            .unionByName(orphans("persons_call", read_table(spark, base, "dispatch_persons").select(F.col("Dis_ID").alias("id")), calls))
            .unionByName(orphans("charges_booking", read_table(spark, base, "jail_charges").select(F.col("Jail_ID").alias("id")), books))
            .unionByName(orphans("court_charge", read_table(spark, base, "court_charges").select(clean("ATN").alias("id")), defendants)))


# DuckDB statements over the same Parquet tables that state these jobs' results independently.
PERSON_CROSS_SOURCE_LINKS_SQL = r"""
WITH m AS (
  SELECT nullif(regexp_replace(MNI_No, '^\s+|\s+$', '', 'g'), '') AS mni, Dis_ID AS c, NULL::BIGINT AS b, NULL::VARCHAR AS p FROM dispatch_persons
  UNION ALL SELECT nullif(regexp_replace(MNI_No, '^\s+|\s+$', '', 'g'), ''), NULL, Jail_ID, NULL FROM jail_bookings
  UNION ALL SELECT nullif(regexp_replace(Index_ID, '^\s+|\s+$', '', 'g'), ''), NULL, NULL,
                   nullif(regexp_replace(Image_ID, '^\s+|\s+$', '', 'g'), '') FROM photo_index)
SELECT mni, count(DISTINCT c) AS calls, count(DISTINCT b) AS bookings, count(DISTINCT p) AS photos,
       ((count(DISTINCT c) > 0)::INT + (count(DISTINCT b) > 0)::INT + (count(DISTINCT p) > 0)::INT) AS sources
FROM m WHERE mni IS NOT NULL GROUP BY mni
"""

EDGE_RULE_CHECK_SQL = r"""
SELECT 'units_call' AS rule, CAST(Dis_ID AS VARCHAR) AS missing_id, count(*) AS rows FROM dispatch_units
WHERE Dis_ID IS NOT NULL AND Dis_ID NOT IN (SELECT Dis_ID FROM dispatch_calls WHERE Dis_ID IS NOT NULL) GROUP BY Dis_ID
UNION ALL
SELECT 'persons_call', CAST(Dis_ID AS VARCHAR), count(*) FROM dispatch_persons
WHERE Dis_ID IS NOT NULL AND Dis_ID NOT IN (SELECT Dis_ID FROM dispatch_calls WHERE Dis_ID IS NOT NULL) GROUP BY Dis_ID
UNION ALL
SELECT 'charges_booking', CAST(Jail_ID AS VARCHAR), count(*) FROM jail_charges
WHERE Jail_ID IS NOT NULL AND Jail_ID NOT IN (SELECT Jail_ID FROM jail_bookings WHERE Jail_ID IS NOT NULL) GROUP BY Jail_ID
UNION ALL
SELECT 'court_charge', a, count(*) FROM (SELECT nullif(regexp_replace(ATN, '^\s+|\s+$', '', 'g'), '') AS a FROM court_charges)
WHERE a IS NOT NULL AND a NOT IN (SELECT nullif(regexp_replace(ATN, '^\s+|\s+$', '', 'g'), '') FROM court_defendants
                                  WHERE nullif(regexp_replace(ATN, '^\s+|\s+$', '', 'g'), '') IS NOT NULL) GROUP BY a
"""
