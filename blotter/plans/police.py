"""Police extracts as graphs: arrests with their incidents, case reports, county bookings and a gang roster.

Each job types its extract once, writes that, and builds all its sets from it. The extracts stand in one
table, with a struct column for each; a row fills the struct of its own extract.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions import dates, numbers
from blotter.functions.codes import ETHNICITY_CODES, RACE_CODES, RACE_LETTERS, recode, sex_and_race
from blotter.functions.identifiers import case_stem, encoded_key, first_known
from blotter.functions.names import last_first_all_middles, suffixes, without_suffixes
from blotter.functions.text import clean, clean_collapsed, compound, joined_text
from blotter.operators.graph import EdgeSet, EntitySet, Graph, build_edge_set, build_entity_set, write_graph
from blotter.operators.repair import null_sentinels
from blotter.operators.sync import SnapshotStore
from blotter.plans.cad import load_into_store, stored_counts
from blotter.session import new_run_dir, use_utc, written
from blotter.sources.files import read_table

FILES = "police_files"
EAST_ZONE = "America/New_York"
SLASH_TIME, PLAIN_DATE, SHORT_DATE = ("yyyy/MM/dd HH:mm",), ("yyyyMMdd",), ("M/d/yy",)


def extract(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The rows of one extract."""
    return read_table(spark, base, FILES).where(F.col(name).isNotNull()).select(f"{name}.*")


def texts(*names: str) -> dict[str, Column]:
    return {n.lower(): clean(n) for n in names}


def columns(*names: str) -> dict[str, Column]:
    return {n: F.col(n) for n in names}


# Arrests with several facts in a column, and the incident files of two years that add to them.

PACKED_MEASURES = r"(\d+)'(\d+)'' - (\d+) LBS\."


def at_time(day: str, time: str) -> Column:
    """The instant of a date and a time in separate columns; noon where the time is missing."""
    return dates.parse_instant(F.concat_ws(" ", clean(day), F.coalesce(clean(time), F.lit("12:00"))), SLASH_TIME, EAST_ZONE)


def typed_arrests(rows: DataFrame) -> DataFrame:
    """Packed arrest rows taken apart. Packed text that doesn't fit its pattern as a whole gives nulls."""
    name = last_first_all_middles(without_suffixes("Name"))
    measures = compound(clean("Height_Weight"), PACKED_MEASURES, ["feet", "inches", "pounds"])
    places = compound(clean("arrest_incident_addresses"), r"(.*)\|(.*)", ["arrest", "incident"])
    rows = rows.withColumns({"parts": name, "measures": measures, "places": places, "traits": sex_and_race("sex_race")})
    return rows.select(
        clean_collapsed("Name").alias("name"),
        dates.parse_date(clean("DOB"), ("yyyy/MM/dd",)).alias("birth_date"),
        *(clean(f"parts.{c}").alias(c) for c in ("first_name", "middle_name", "last_name")),
        suffixes("Name").alias("suffixes"),
        "traits.*",
        (F.col("measures.feet").cast("int") * 12 + F.col("measures.inches").cast("int")).alias("height_in"),
        F.col("measures.pounds").cast("int").alias("weight_lb"),
        clean_collapsed("places.arrest").alias("arrest_address"),
        clean_collapsed("places.incident").alias("incident_address"),
        at_time("arr_date", "Time").alias("arrested"),
        *(clean(c).alias(n) for c, n in (("bookingnum", "booking"), ("type_charge", "category"), ("Charge", "charge"), ("Case_Number", "case"))),
    )


def arrest_graph(rows: DataFrame) -> Graph:
    """Arrestees, incidents, their addresses and the offences of typed arrest rows."""
    traits = columns("first_name", "middle_name", "last_name", "suffixes", "sex", "race", "ethnicity", "height_in", "weight_lb")
    person = EntitySet("person", columns("name", "birth_date"), traits, where=F.col("name").isNotNull())
    incident = EntitySet("incident", columns("case"))
    address = EntitySet("address", {"address": F.col("incident_address")}, {"beat": F.lit(None).cast("string")})
    offence = EntitySet("offence", columns("booking"), columns("charge"))
    return Graph(
        {e.name: build_entity_set([(rows, [e])]) for e in (person, incident, address, offence)},
        {
            "arrested_in": build_edge_set([(rows, [EdgeSet("arrested_in", person, incident, props=columns("arrested", "booking", "category", "charge", "arrest_address"))])]),
            "occurred_at": build_edge_set([(rows, [EdgeSet("occurred_at", incident, address)])]),
        },
    )


def incident_graph(rows: DataFrame) -> Graph:
    """Incidents with their times, class and place from a yearly file."""
    moments = {n: at_time(day, time) for n, day, time in (("reported", "Rpt_Date", "OLrep_time"), ("started", "From_Date", "OLstart_time"), ("ended", "To_Date", "OLend_time"))}
    facts = {"class": clean("Class"), "ibr_codes": clean("IBR_Code_Counts"), "flags": clean("Flags"), "narrative": clean("comments"), "status": clean("Case_Status")}
    incident = EntitySet("incident", {"case": clean("Case_Off_Seq")}, moments | facts)
    address = EntitySet("address", {"address": clean_collapsed("Location")}, {"beat": clean("Beat_Sector_Neighborhood")})
    return Graph({e.name: build_entity_set([(rows, [e])]) for e in (incident, address)}, {"occurred_at": build_edge_set([(rows, [EdgeSet("occurred_at", incident, address)])])})


ARREST_KEYS = {"person": ["name", "birth_date"], "incident": ["case"], "address": ["address"], "offence": ["booking"]}


def arrest_incident_graph(spark: SparkSession, base: str, store_root: str | None = None) -> DataFrame:
    """Load arrests, then let each year's incident file add to the stored incidents; one row per set with its rows."""
    use_utc(spark)
    root = new_run_dir(spark, "arrest_incident_graph")
    store = SnapshotStore(spark, store_root or f"{root}/store")
    arrests = written(typed_arrests(extract(spark, base, "packed_arrests")), f"{root}/arrests")
    load_into_store(store, arrest_graph(arrests), ARREST_KEYS)
    for year in ("incidents_2016", "incidents_2017"):
        load_into_store(store, incident_graph(extract(spark, base, year)), ARREST_KEYS)
    return stored_counts(store)


# Arrest reports and all other reports, which meet in the incident of their case number's stem.


def typed_reports(arrests: DataFrame, others: DataFrame) -> DataFrame:
    """Both kinds of report in one layout.

    A person is known by the social security number, else by surname, first name and birth date.
    """
    both = arrests.withColumns({"kind": F.lit("arrest"), "PersonType": F.lit("Arrestee")}).unionByName(others.withColumn("kind", F.lit("other")), allowMissingColumns=True)
    street = joined_text(" ", clean("StreetNum"), clean_collapsed("StreetName"))
    named = F.when(clean("lastname").isNotNull(), encoded_key(*(F.upper(clean_collapsed(c)) for c in ("lastname", "firstname")), clean("DOB")))
    return both.select(
        "kind",
        case_stem(clean("casenum")).alias("case"),
        clean("casenum").alias("report"),
        first_known(clean("SSN"), named).alias("person"),
        clean("SSN").alias("ssn"),
        dates.parse_date(clean("DOB"), PLAIN_DATE).alias("birth_date"),
        dates.parse_date(clean("reporteddate"), PLAIN_DATE).alias("reported"),
        recode(clean("race"), RACE_LETTERS).alias("race"),
        street.alias("street"),
        joined_text(", ", joined_text(" ", street, clean("City")), clean("State")).alias("address"),
        *(clean(c).alias(n) for c, n in (("ibrcode", "nibrs"), ("lastname", "last_name"), ("firstname", "first_name"), ("Sex", "sex"), ("City", "city"), ("State", "state"), ("TypeOfArrest", "category"), ("PersonType", "person_type"))),
    )


def report_graph(rows: DataFrame) -> Graph:
    """Incidents that both kinds of report share, with arrestees, other people and addresses."""
    arrest = F.col("kind") == "arrest"
    incident = EntitySet("incident", columns("case"), columns("report", "nibrs", "reported"))
    traits = columns("ssn", "last_name", "first_name", "birth_date", "race", "sex", "person_type")
    arrestee = EntitySet("arrestee", columns("person"), traits, where=arrest)
    involved = EntitySet("involved_person", columns("person"), traits, where=~arrest)
    address = EntitySet("address", columns("address"), columns("street", "city", "state"))
    edges = [
        EdgeSet("arrestee_appears_in", arrestee, incident),
        EdgeSet("arrested_in", arrestee, incident, key=columns("report"), props=columns("nibrs", "category")),
        EdgeSet("arrest_occurred_at", incident, address, where=arrest),
        EdgeSet("involved_appears_in", involved, incident),
        EdgeSet("report_occurred_at", incident, address, where=~arrest),
    ]
    return Graph({e.name: build_entity_set([(rows, [e])]) for e in (incident, arrestee, involved, address)}, {e.name: build_edge_set([(rows, [e])]) for e in edges})


def police_report_graph(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Merge arrest and other reports into incidents by case-number stem; one row per written set."""
    use_utc(spark)
    root = out or new_run_dir(spark, "police_report_graph")
    rows = written(typed_reports(extract(spark, base, "arrest_reports"), extract(spark, base, "other_reports")), f"{root}/typed")
    return write_graph(spark, report_graph(rows), f"{root}/graph")


# County bookings.


def booking_home_sets(rows: DataFrame) -> Graph:
    """People, their bookings and the homes they gave."""

    def day(c: str) -> Column:
        return dates.parse_instant(clean(c), SHORT_DATE, EAST_ZONE)

    race = clean("race")
    traits = {"first_name": clean("f_name"), "middle_name": clean("m_name"), "last_name": clean("l_name"), "ssn": clean("ssno"), "birth_date": dates.parse_date(clean("dt_ob"), SHORT_DATE)}
    traits |= {"race": recode(race, RACE_CODES), "ethnicity": recode(race, ETHNICITY_CODES), "marital_status": clean("marit"), "birth_place": clean("birth")}
    traits |= {"eyes": clean("eyes"), "hair": clean("hair"), "height": clean("hgt"), "weight_lb": numbers.strict_int("wgt"), "complexion": clean("cmplx")}
    person = EntitySet("person", {"person": clean("insno_a")}, traits)
    facts = {"assigned": day("dt_asg"), "released": day("dt_rel"), "release_comment": clean("rel_com"), "release_type": clean("rel_type")}
    facts |= {"bail": numbers.as_double("bail"), "offence": clean("maj_off"), "agency": clean("ar_agen")}
    booking = EntitySet("booking", {"docket": clean("dockno")}, facts)
    place = joined_text(", ", joined_text(" ", clean_collapsed("addr"), clean("city")), joined_text(" ", clean("state"), clean("zip")))
    home = EntitySet("address", {"address": place}, {"street": clean_collapsed("addr")} | texts("city", "state", "zip"))
    return Graph(
        {e.name: build_entity_set([(rows, [e])]) for e in (person, booking, home)},
        {"booked_in": build_edge_set([(rows, [EdgeSet("booked_in", person, booking)])]), "lives_at": build_edge_set([(rows, [EdgeSet("lives_at", person, home)])])},
    )


def booking_home_graph(spark: SparkSession, base: str) -> DataFrame:
    """People, county bookings and home addresses; one row per written set."""
    use_utc(spark)
    return write_graph(spark, booking_home_sets(extract(spark, base, "county_bookings")), new_run_dir(spark, "booking_home_graph"))


# Gang roster.

HOME_PARTS = [f"Address_{p}" for p in ("StreetNumber", "StreetName", "StreetSuffix", "StreetUnit", "City", "State", "Zip")]


def membership_sets(rows: DataFrame) -> Graph:
    """People, gangs, birthplaces, homes and warrants; membership is stored in both directions.

    A warrant is its flag, and only people with an active one are linked to it.
    """
    rows = null_sentinels(rows, [(rows.columns, ["NULL"], [])])
    names = {"first_name": clean("Name_Given"), "middle_name": clean("Name_Middle"), "last_name": clean("Name_Sur")}
    person = EntitySet("person", texts("xref"), names | texts("Sex", "Race", "Height", "Weight", "HairColor", "EyeColor") | {"birth_date": dates.parse_date(clean("Birth_Date"), ("M/d/yyyy",))})
    gang = EntitySet("gang", texts("Gang_Code"), texts("Gang_Name"))
    birthplace = EntitySet("birthplace", texts("Birth_City", "Birth_State"), texts("Birth_Country"))
    home = EntitySet("home", texts(*HOME_PARTS))
    active = F.upper(clean("hasActiveFelonyWarrant")).isin("Y", "YES", "TRUE", "1")
    warrant = EntitySet("warrant", {"active_felony": active}, where=active)
    edges = [EdgeSet("has_members", gang, person), EdgeSet("member_of", person, gang), EdgeSet("lived_in", person, home), EdgeSet("born_in", person, birthplace), EdgeSet("has_felony_warrant", person, warrant)]
    return Graph({e.name: build_entity_set([(rows, [e])]) for e in (person, gang, birthplace, home, warrant)}, {e.name: build_edge_set([(rows, [e])]) for e in edges})


def group_membership_graph(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The gang roster as a graph; one row per written set."""
    use_utc(spark)
    root = out or new_run_dir(spark, "group_membership_graph")
    return write_graph(spark, membership_sets(extract(spark, base, "group_members")), root)
