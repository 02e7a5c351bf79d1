"""Standardisation jobs over the dispatch tables: names, codes, flags, numbers, ids, dates, addresses.

Each job reports one row per distinct raw value with its standardised forms, so
the rules can be reviewed against everything the source actually holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions import numbers
from blotter.functions.addresses import standard_address
from blotter.functions.codes import PERSON_ROLES, RACE_LETTERS, recode
from blotter.functions.identifiers import case_stem, officer_id, phone_digits
from blotter.functions.names import free_text_parts, is_organisation
from blotter.functions.text import clean, strip, words
from blotter.operators.filters import keyed_sample as keyed_sample_rows
from blotter.plans.dispatch_common import CALLS, PERSONS, STAFF, wall, with_route
from blotter.session import use_utc
from blotter.sources.files import read_table


def dispatch_name_parts(spark: SparkSession, base: str) -> DataFrame:
    """Free-text party names split into first, middle names and last, organisations skipped."""
    names = read_table(spark, base, PERSONS).select(F.col("OName").alias("name")).filter("name is not null").distinct()
    parts = names.withColumn("p", free_text_parts("name"))
    return parts.select("name", "p.is_org", "p.first_name", "p.middle_names", "p.last_name")


def organisation_parties(spark: SparkSession, base: str) -> DataFrame:
    """Party names that are organisations or units, with their row counts."""
    df = read_table(spark, base, PERSONS).filter(F.col("OName").isNotNull())
    counts = df.groupBy(F.col("OName").alias("name")).agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("name", is_organisation("name").alias("is_org"), "rows")


def route_dispatch_persons(spark: SparkSession, base: str) -> DataFrame:
    """Each person row version routed by whether it names a person and whether it describes a vehicle."""
    df = read_table(spark, base, PERSONS).dropDuplicates(["ID", "upsize_ts"])
    return with_route(df).select("ID", "upsize_ts", "is_person", "has_vehicle", "route")


def recode_roles(spark: SparkSession, base: str) -> DataFrame:
    """Role codes of persons in calls turned into labels; unknown non-null codes give ''."""
    df = read_table(spark, base, PERSONS)
    counts = df.groupBy(F.col("Type").alias("code")).agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("code", recode("code", PERSON_ROLES, default="").alias("label"), "rows")


def recode_race(spark: SparkSession, base: str, table=RACE_LETTERS) -> DataFrame:
    """One-letter race codes mapped to race labels by a replaceable table."""
    df = read_table(spark, base, PERSONS)
    counts = df.groupBy(F.col("ORace").alias("code")).agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("code", recode("code", table).alias("race"), "rows")


def coerce_numbers(spark: SparkSession, base: str) -> DataFrame:
    """Age text read as numbers in strict and lenient modes, one row per distinct stripped value."""
    df = read_table(spark, base, PERSONS).select(strip("Age").alias("raw")).filter("raw is not null").distinct()
    return df.select("raw", numbers.strict_int("raw").alias("strict"), numbers.lenient_int("raw").alias("lenient"),
                     numbers.as_double("raw").alias("as_double"))


def coerce_booleans(spark: SparkSession, base: str) -> DataFrame:
    """Cell-phone flags read as booleans in the tokens, true_only and present modes."""
    df = read_table(spark, base, PERSONS).select(F.col("CellPhone").alias("raw")).distinct()
    return df.select("raw", numbers.bool_tokens("raw").alias("tokens"), numbers.bool_true_only("raw").alias("true_only"),
                     numbers.bool_present("raw").alias("present"))


def extract_years(spark: SparkSession, base: str) -> DataFrame:
    """Vehicle years written as 2014, 14, 3/2014, 2014.0 or DOB, read as integers with no century added."""
    df = read_table(spark, base, PERSONS).select(F.col("VehYear").alias("raw")).filter("raw is not null").distinct()
    parts = F.split(F.col("raw"), "/")
    last = strip(F.element_at(parts, -1))
    first = strip(F.element_at(parts, 1))
    year = (F.when(numbers.as_double(last).isNotNull(), numbers.lenient_int(last))
            .when(F.col("raw").contains("DOB"), F.lit(None).cast("int"))
            .otherwise(numbers.lenient_int(first)))
    return df.select("raw", year.alias("year"))


def standardize_identifiers(spark: SparkSession, base: str) -> DataFrame:
    """Phone numbers reduced to their characters and case numbers reduced to their stem."""
    calls = read_table(spark, base, CALLS)
    persons = read_table(spark, base, PERSONS)
    phones = (calls.select(F.col("LPhone").alias("raw"))
              .unionByName(calls.select(F.col("CallNumber_911").alias("raw")))
              .unionByName(persons.select(F.col("OPhone").alias("raw")))
              .filter("raw is not null").distinct()
              .select(F.lit("phone").alias("kind"), "raw", phone_digits("raw").alias("value")))
    cases = (calls.select(F.col("Case_Number").alias("raw")).filter("raw is not null").distinct()
             .select(F.lit("case").alias("kind"), "raw", case_stem("raw").alias("value")))
    return phones.unionByName(cases)


def personnel_badges(spark: SparkSession, base: str) -> DataFrame:
    """Staff officer and employee ids standardised, with whether each is active."""
    df = read_table(spark, base, STAFF)

    def active(c):
        t = clean(c)
        return F.when(t.isNotNull(), ~F.lower(t).startswith("x_"))

    return df.select("SystemUserId", officer_id("OfficerId").alias("officer_id"), active("OfficerId").alias("active"),
                     officer_id("EmployeeId").alias("employee_id"), active("EmployeeId").alias("employee_active"))


def officer_labels(spark: SparkSession, base: str) -> DataFrame:
    """Assigned-officer labels ('1042 FIRST LAST' or 'X_1042') split into badge, inactive flag and name."""
    df = read_table(spark, base, CALLS).select(clean("ASSIGNED_OFFICER").alias("label")).filter("label is not null").distinct()
    staged = df.withColumn("w", words("label"))
    badge = F.when(F.col("label").rlike("^[0-9]"), F.get("w", 0))
    inactive = F.lower(F.col("label")).startswith("x_")
    rest = F.when(badge.isNotNull(), F.slice("w", 2, F.size("w"))).otherwise(F.col("w"))
    name = F.when(~inactive & (F.size(rest) > 0), F.array_join(rest, " "))
    return staged.select("label", badge.alias("badge"), inactive.alias("inactive"), name.alias("name"))


def date_parts(spark: SparkSession, base: str) -> DataFrame:
    """Date, time, ISO date-time text and weekday of each distinct call time; unparsed values give nulls."""
    use_utc(spark)
    df = read_table(spark, base, CALLS).select(F.col("CFS_DateTimeJanet").alias("raw")).filter("raw is not null").distinct()
    staged = df.withColumn("w", wall("raw"))
    return staged.select(
        "raw",
        F.date_format("w", "yyyy-MM-dd").alias("date"),
        F.date_format("w", "HH:mm:ss").alias("time"),
        F.date_format("w", "yyyy-MM-dd'T'HH:mm:ss").alias("date_time"),
        F.upper(F.date_format("w", "EEEE")).alias("weekday"),
    )


def standardize_addresses(spark: SparkSession, base: str) -> DataFrame:
    """Call addresses as a street or an intersection, with the shared address key."""
    df = read_table(spark, base, CALLS).select(clean("LAddress").alias("address")).filter("address is not null").distinct()
    return df.withColumn("a", standard_address("address")).select("address", "a.street", "a.intersection", "a.address_key")


def keyed_sample(spark: SparkSession, base: str, fraction: float = 0.1) -> DataFrame:
    """Repeatable sample of person rows for trial loads; all rows of an ID are kept or dropped together."""
    df = read_table(spark, base, PERSONS)
    return keyed_sample_rows(df, F.col("ID"), fraction).select("ID", "upsize_ts")


def coordinates_of(df: DataFrame, column: str = "location") -> DataFrame:
    """Latitude and longitude of a final '(lat, lon)' group of each distinct location text; never 0.0 for a missing pair."""
    from blotter.functions.addresses import trailing_coordinates

    locs = df.select(F.col(column).alias("location")).distinct()
    return locs.withColumn("c", trailing_coordinates("location")).select("location", "c.lat", "c.lon")


def geocode_calls(calls: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Each call row's address with the formatted address and point of its best gazetteer match.

    ``gazetteer`` has address_key, rank, formatted and point (struct lon, lat).
    Distinct call addresses are matched once and joined back.
    """
    from blotter.functions.addresses import address_key
    from blotter.operators.joins import geocode_join

    return geocode_join(calls.select("Dis_ID", clean("LAddress").alias("address")), address_key(F.col("address")),
                        gazetteer, "address_key", "rank", ["formatted", "point"])


# DuckDB statements over the same Parquet tables that state these jobs' results independently.
RECODE_ROLES_SQL = r"""
SELECT "Type" AS code,
       CASE WHEN "Type" IS NULL THEN NULL
            ELSE coalesce(CASE "Type" WHEN '0' THEN 'Victim' WHEN '1' THEN 'Witness' WHEN '2' THEN 'Suspect'
                 WHEN '3' THEN 'Reported By' WHEN '4' THEN 'Other' WHEN '5' THEN 'Passenger' WHEN '6' THEN 'Driver'
                 WHEN '7' THEN 'Driver Secured' WHEN '8' THEN 'Passenger Secured' WHEN '9' THEN 'Secured Person' END, '')
       END AS label,
       count(*) AS rows
FROM dispatch_persons GROUP BY "Type"
"""

RECODE_RACE_SQL = r"""
SELECT ORace AS code,
       CASE ORace WHEN 'A' THEN 'asian' WHEN 'I' THEN 'asian' WHEN 'B' THEN 'black' WHEN 'W' THEN 'white'
                  WHEN 'P' THEN 'pacisland' WHEN 'U' THEN '' END AS race,
       count(*) AS rows
FROM dispatch_persons GROUP BY ORace
"""

COERCE_BOOLEANS_SQL = r"""
SELECT raw,
       CASE WHEN t IN ('1', 'true', 'yes') THEN true WHEN t IN ('0', 'false', 'no') THEN false END AS tokens,
       CASE WHEN t IS NULL THEN NULL ELSE t IN ('1', 'true', 'yes') END AS true_only,
       raw IS NOT NULL AS present
FROM (SELECT DISTINCT CellPhone AS raw, lower(regexp_replace(CellPhone, '^\s+|\s+$', '', 'g')) AS t FROM dispatch_persons)
"""

STANDARDIZE_IDENTIFIERS_SQL = r"""
SELECT DISTINCT 'phone' AS kind, raw, regexp_replace(raw, '[() -]', '', 'g') AS value
FROM (SELECT LPhone AS raw FROM dispatch_calls UNION ALL SELECT CallNumber_911 FROM dispatch_calls
      UNION ALL SELECT OPhone FROM dispatch_persons) WHERE raw IS NOT NULL
UNION ALL
SELECT DISTINCT 'case', Case_Number, regexp_replace(Case_Number, '-\p{L}.*$', '')
FROM dispatch_calls WHERE Case_Number IS NOT NULL
"""

ORGANISATION_PARTIES_SQL = r"""
SELECT OName AS name,
       regexp_matches(regexp_replace(regexp_replace(OName, '[0-9]', '', 'g'), '^\s+|\s+$', '', 'g'),
         '(?i)(^|[^\p{L}\p{N}_])(UNIVERSITY|EMS|ENGINE|FIRE|RESCUE|JCAS|AMB|JCSO|UNITS|UI|DPS|HONDA|LP|REHABILITATION|INC|IOWA|ADT|VERIZON|SPRINT|SANDWICHES|AT&T|BLDG|CENTER|CELLULAR|INTERNATIONAL|SCIENCES)([^\p{L}\p{N}_]|$)') AS is_org,
       count(*) AS rows
FROM dispatch_persons WHERE OName IS NOT NULL GROUP BY OName
"""

KEYED_SAMPLE_SQL = r"""
SELECT ID, upsize_ts FROM dispatch_persons
WHERE ('0x' || substr(md5(CAST(ID AS VARCHAR)), 1, 8))::UBIGINT::DOUBLE < 0.1 * 4294967296.0
"""

DATE_PARTS_SQL = r"""
SELECT raw, strftime(w, '%Y-%m-%d') AS date, strftime(w, '%H:%M:%S') AS time,
       strftime(w, '%Y-%m-%dT%H:%M:%S') AS date_time, upper(dayname(w)) AS weekday
FROM (SELECT raw, coalesce(try_strptime(t, '%Y-%m-%d %H:%M:%S.%f'), try_strptime(t, '%Y-%m-%d %H:%M:%S')) AS w
      FROM (SELECT DISTINCT CFS_DateTimeJanet AS raw, regexp_replace(CFS_DateTimeJanet, '^\s+|\s+$', '', 'g') AS t
            FROM dispatch_calls WHERE CFS_DateTimeJanet IS NOT NULL))
"""

STANDARDIZE_ADDRESSES_SQL = r"""
WITH a AS (SELECT DISTINCT nullif(regexp_replace(LAddress, '^\s+|\s+$', '', 'g'), '') AS address FROM dispatch_calls),
s AS (SELECT address,
             CASE WHEN NOT contains(address, '/') THEN regexp_replace(upper(address), ',\s*', ', ', 'g') END AS street,
             CASE WHEN contains(address, '/') THEN replace(address, '/', ' & ') END AS intersection
      FROM a WHERE address IS NOT NULL)
SELECT address, street, intersection, regexp_replace(upper(coalesce(street, intersection)), '\s', '', 'g') AS address_key FROM s
"""

COERCE_NUMBERS_SQL = r"""
SELECT raw,
       CASE WHEN regexp_matches(raw, '^[+-]?[0-9]+$') THEN TRY_CAST(raw AS INTEGER) END AS strict,
       CASE WHEN regexp_matches(raw, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN TRY_CAST(trunc(TRY_CAST(raw AS DOUBLE)) AS INTEGER) END AS lenient,
       CASE WHEN regexp_matches(raw, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN TRY_CAST(raw AS DOUBLE) END AS as_double
FROM (SELECT DISTINCT regexp_replace(Age, '^\s+|\s+$', '', 'g') AS raw FROM dispatch_persons WHERE Age IS NOT NULL)
"""
