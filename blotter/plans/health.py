"""Health visits with police and jail records: frequent users, bookings after visits, and a release without personal data."""

from __future__ import annotations

import hashlib
import hmac

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions import dates
from blotter.functions.names import match_name
from blotter.functions.text import clean_collapsed, clean_upper
from blotter.operators.followups import with_followed
from blotter.operators.joins import salted_join
from blotter.plans import agency as agency_jobs
from blotter.plans.jail import with_booking_times
from blotter.plans.people import agency_match_keys, jail_match_keys
from blotter.session import new_run_dir, use_utc, written
from blotter.sources.files import read_table

PERSON = ["last", "first", "birth_date"]
IDENTIFIED = "last is not null and first is not null and birth_date is not null"
ISO = ("yyyy-MM-dd",)
# Days after a visit in which a booking counts as its follow-up.
FOLLOW_UP_DAYS = 30
# Least number of patients who must share their traits for these to be released.
LEAST_PATIENTS = 5


def visits(spark: SparkSession, base: str) -> DataFrame:
    """One row per visit (repeated rows are copies) with the person's match key and the day of the visit."""
    return (
        read_table(spark, base, "health_visits")
        .dropDuplicates(["id"])
        .withColumns({"last": match_name("LastName"), "first": F.upper(clean_collapsed("FirstName")), "birth_date": dates.parse_date("BirthDate", ISO), "day": dates.parse_date("visitDate", ISO)})
    )


def high_utilizers(spark: SparkSession, base: str, most: int = 100) -> DataFrame:
    """The people with the most health visits, jail bookings and arrests together, among those known to health care and to police or jail.

    Each use is counted once per person, whatever number of rows tells of it.
    """
    use_utc(spark)

    def uses(kind: str, rows: DataFrame, *ref: str) -> DataFrame:
        return rows.select(*PERSON, F.lit(kind).alias("kind"), F.array(*(F.col(c).cast("string") for c in ref)).alias("ref"))

    booked = with_booking_times(read_table(spark, base, "jail_bookings"))
    arrested = agency_jobs.with_dates(agency_jobs.suspect_rows(spark, base))
    events = (
        uses("visit", visits(spark, base), "id")
        .union(uses("booking", jail_match_keys(booked, "Jail_ID"), "Jail_ID"))
        .union(uses("arrest", agency_match_keys(arrested, agency_jobs.arrest_number().alias("number")).where("agency is not null and number is not null"), "agency", "number"))
    )
    counts = {f"{kind}s": F.count_if(F.col("kind") == kind) for kind in ("visit", "booking", "arrest")}
    people = events.where(IDENTIFIED).distinct().groupBy(*PERSON).agg(*(n.alias(name) for name, n in counts.items()))
    people = people.where("visits > 0 and bookings + arrests > 0").withColumn("total", F.col("visits") + F.col("bookings") + F.col("arrests"))
    order = [F.desc("total"), *PERSON]
    top = people.orderBy(*order).limit(most)  # the window below sees these rows alone
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), F.col("last").alias("last_name"), F.col("first").alias("first_name"), "birth_date", *counts, "total")


def visit_booking_followups(spark: SparkSession, base: str) -> DataFrame:
    """Share of health visits after which the same person is booked into jail within 30 days, per visit reason.

    Visits so late that the bookings don't cover their 30 days are left out.
    """
    use_utc(spark)
    booked = with_booking_times(read_table(spark, base, "jail_bookings"))
    booked = jail_match_keys(booked, F.unix_date(F.to_date("booked_in")).alias("at")).where("at is not null")
    latest = booked.agg(F.max("at")).first()[0]
    seen = visits(spark, base).where(IDENTIFIED).select(*PERSON, clean_upper("VisitReason").alias("reason"), F.unix_date("day").alias("at"))
    seen = seen.where(F.col("at") <= F.lit(latest).cast("int") - FOLLOW_UP_DAYS)
    rates = with_followed(seen, booked.where(IDENTIFIED), PERSON, FOLLOW_UP_DAYS, "again").groupBy("reason")
    return rates.agg(F.count(F.lit(1)).alias("visits"), F.count_if("again").alias("followed")).withColumn("rate", F.col("followed") / F.col("visits"))


def pseudonyms(secret: str):
    """A column function that gives each text a code which only the secret's holder can compute.

    It runs in Python, so that the secret shows up in no query plan or event log.
    """

    @F.pandas_udf("string")
    def code(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: hmac.new(secret.encode(), t.encode(), hashlib.sha256).hexdigest(), na_action="ignore")

    return code


def research_release(spark: SparkSession, base: str, secret: str) -> DataFrame:
    """Health visits for researchers: coded patients, years and decades for dates, and no traits that fewer than five patients share.

    Releases made with one ``secret`` can be linked by patient; without it, nobody can tell whose code is whose.
    """
    if not secret:
        raise ValueError("a release needs a secret")
    use_utc(spark)
    rows = visits(spark, base)
    born = F.year("birth_date")
    traits = {"birth_decade": (born - born % 10).cast("int"), "sex": clean_upper("Sex"), "race": clean_upper("Race")}
    rows = rows.select(
        "id",
        pseudonyms(secret)(clean_upper("SubjectIdentification")).alias("patient"),
        F.year("day").alias("visit_year"),
        clean_upper("VisitReason").alias("reason"),
        clean_upper("DrugType").alias("drug"),
        *(c.alias(n) for n, c in traits.items()),
        F.to_json(F.struct(*(c.alias(n) for n, c in traits.items()))).alias("traits"),
    )
    rows = written(rows, f"{new_run_dir(spark, 'research_release')}/visits")
    patients = rows.where("patient is not null").select("traits", "patient").distinct().groupBy("traits").agg(F.count(F.lit(1)).alias("patients"))
    judged = salted_join(rows, patients, "traits").withColumn("hidden", F.coalesce(F.col("patients") < LEAST_PATIENTS, F.lit(True)))
    shown = {n: F.when(~F.col("hidden"), F.col(n)) for n in traits}
    return judged.withColumns(shown).select("patient", "visit_year", "birth_decade", "reason", "drug", "sex", "race", "hidden")
