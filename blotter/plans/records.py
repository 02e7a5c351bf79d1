"""Flat record lists, justice extracts and health visits as typed entity and edge tables.

Every job types its columns first and keeps what does not fit its type in a rejects table, then
writes one table for each set and returns their row counts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.addresses import trailing_coordinates
from blotter.functions.identifiers import canonical_uuid
from blotter.functions.names import last_first_one_middle
from blotter.functions.text import clean, clean_collapsed, joined_text
from blotter.operators.conform import Declared, conform
from blotter.operators.edge_rules import EdgeRule, split_by_rules
from blotter.operators.graph import EdgeSet, EntitySet, Graph, build_edge_set, build_entity_set, write_all, write_graph
from blotter.operators.repair import numbered_copies
from blotter.session import new_run_dir, use_utc
from blotter.sources.files import read_table

FLAT, JUSTICE, HEALTH = "flat_files", "justice_records", "health_visits"
US_DATE, ISO_DATE = Declared("date", ("M/d/yyyy",)), Declared("date", ("yyyy-MM-dd",))
SHORT_US_DATE, MONTH_NAME_DATE = Declared("date", ("M/d/yy",)), Declared("date", ("d-MMM-yy",))
WHOLE, NUMBER = Declared("int"), Declared("double")


def texts(*names: str) -> dict[str, Column]:
    """Trimmed columns under their names in lower case."""
    return {n.lower(): clean(n) for n in names}


def typed(*names: str) -> dict[str, Column]:
    return {n.lower(): F.col(n) for n in names}


@dataclass(frozen=True)
class FlatList:
    """How one list becomes entities: typed columns, the key, and all other properties.

    Without a key every row is an entity of its own, equal rows too.
    """

    key: Mapping[str, Column]
    props: Mapping[str, Column]
    types: Mapping[str, Declared] = field(default_factory=dict)


def flat_lists() -> dict[str, FlatList]:
    caller = last_first_one_middle("NAME")
    inmate = last_first_one_middle("Name")
    place = trailing_coordinates("LOCATION")
    return {
        "airports": FlatList(
            texts("Airport_ID"),
            texts("Name", "City", "Country", "IATA", "ICAO") | typed("Latitude", "Longitude", "Altitude"),
            {"Latitude": NUMBER, "Longitude": NUMBER, "Altitude": NUMBER},
        ),
        "registered_people": FlatList(texts("first_name", "last_name") | typed("dob"), {"uuid": canonical_uuid("uuid")} | texts("ssn", "sex", "race", "ethnicity"), {"dob": ISO_DATE}),
        "shelter_arrests": FlatList(
            texts("person_id_no"),
            texts("case", "last_name", "first_name", "middle", "sex", "race", "location", "ncic_exp_desc")
            | typed("dob", "occ_year")
            | {"time_occ": F.lpad(clean("time_occ"), 4, "0")},
            {"dob": US_DATE, "occ_year": US_DATE},
        ),
        "stolen_cars": FlatList(
            texts("CASE"),
            texts("OFFENSE_CODE", "OFFENSE_DESCRIPTION") | typed("REPORT_DATE", "OCC_DATE") | {"location": clean_collapsed("LOCATION"), "latitude": place["lat"], "longitude": place["lon"]},
            {"REPORT_DATE": US_DATE, "OCC_DATE": US_DATE},
        ),
        "deidentified_arrests": FlatList({}, texts("county", "gender", "race", "offense_level", "offense_code", "disposition") | typed("year", "age"), {"year": WHOLE, "age": WHOLE}),
        "calls_for_service": FlatList(
            texts("CALL_FOR_SERVICE", "NAME", "PERSON_TYPE", "ADDRESS", "TYPE_OF_CALL", "CLEARED_BY") | typed("DOB"),
            {"first_name": caller["first_name"], "last_name": caller["last_name"]},
            {"DOB": SHORT_US_DATE},
        ),
        "jail_roster": FlatList(
            {"first_name": inmate["first_name"], "last_name": inmate["last_name"]} | typed("Date_of_Birth"),
            {"middle_name": inmate["middle_name"]} | typed("Date_Booked", "Date_Released"),
            {"Date_of_Birth": MONTH_NAME_DATE, "Date_Booked": MONTH_NAME_DATE, "Date_Released": MONTH_NAME_DATE},
        ),
        "address_list": FlatList(
            {"address": joined_text(", ", joined_text(" ", *map(clean, ("NUMBER", "STREET", "UNIT"))), clean("CITY"), clean("POSTCODE"))},
            texts("NUMBER", "STREET", "UNIT", "CITY", "POSTCODE"),
        ),
    }


def flat_entities(rows: DataFrame, name: str, spec: FlatList) -> tuple[DataFrame, DataFrame | None]:
    """(entities, rejects) of one list's rows; no rejects where all columns are text."""
    fields = rows.columns
    key = spec.key
    if not key:
        rows = numbered_copies(rows)
        rows = rows.withColumn("row_key", F.sha2(F.to_json(F.struct(*fields, "copy")), 256))
        key = {"row_key": F.col("row_key")}
    ready, rejects = conform(rows, spec.types, fields[0] if spec.key else "row_key", name, name) if spec.types else (rows, None)
    return build_entity_set([(ready, [EntitySet(name, key, spec.props)])]), rejects


def flat_entity_load(spark: SparkSession, base: str) -> DataFrame:
    """One entity for each record of eight flat lists, from airports to addresses, with no edges."""
    use_utc(spark)
    table = read_table(spark, base, FLAT)
    made = {name: flat_entities(table.where(F.col(name).isNotNull()).select(f"{name}.*"), name, spec) for name, spec in flat_lists().items()}
    graph = Graph(entities={name: entities for name, (entities, _) in made.items()})
    return write_graph(spark, graph, new_run_dir(spark, "flat_entity_load"), {f"{name}_rejects": r for name, (_, r) in made.items() if r is not None})


JUSTICE_TYPES = {
    **dict.fromkeys(("BirthDate", "IncidentDate", "ArrestDate"), US_DATE),
    **dict.fromkeys(("SentenceDurationYrs", "SentenceTermDays"), NUMBER),
    "AgeAtBooking": WHOLE,
}


def justice_graph(rows: DataFrame) -> Graph:
    """The sets of typed justice rows: three officer roles feed one officer set."""

    def officer(role: str, name: str) -> EntitySet:
        return EntitySet("officer", {"badge": clean(f"{role}OfficerBadgeID")}, {"first_name": clean(f"{name}OfficerFirstName"), "last_name": clean(f"{name}OfficerLastName")})

    arresting, transporting, releasing = officer("Arresting", "Arr"), officer("Transp", "Transp"), officer("Release", "Rel")
    person = EntitySet(
        "person",
        texts("SubjectIdentification"),
        texts("FirstName", "LastName", "Sex", "Race", "Ethnicity", "EyeColorText", "SocialSecurityNumber", "RegisteredSexOffender") | typed("BirthDate"),
    )
    others = {
        "appears_in_incident": EntitySet("incident", texts("IncidentID"), texts("IncidentStreet", "IncidentCity", "DrugsPresent", "WeaponPresent") | typed("IncidentDate")),
        "charged_with": EntitySet("charge", texts("ChargeID"), texts("OffenseLocalStatute", "OffenseLocalText", "ChargeLevel", "ChargeLevelState")),
        "arrested_in": EntitySet("arrest", texts("ArrestNumber"), texts("ArrestCategory", "WarrantType", "ArrestingAgencyName") | typed("ArrestDate")),
        "appears_in_booking": EntitySet("booking", texts("BookingID"), typed("AgeAtBooking")),
        "appears_in_case": EntitySet("case", texts("CaseID"), texts("ConvictionResults") | typed("SentenceDurationYrs", "SentenceTermDays")),
    }
    ends = others | {"arrested_by": arresting, "transported_by": transporting, "released_by": releasing}
    entities = {e.name: build_entity_set([(rows, [e])]) for e in (person, *others.values())}
    entities["officer"] = build_entity_set([(rows, [arresting, transporting, releasing])])
    return Graph(entities, {name: build_edge_set([(rows, [EdgeSet(name, person, end)])]) for name, end in ends.items()})


def health_graph(rows: DataFrame) -> Graph:
    """Patients, their admissions and the assessments made in them, of typed visit rows."""
    patient = EntitySet("patient", texts("SubjectIdentification"), texts("FirstName", "LastName", "Sex", "Race", "Ethnicity") | typed("BirthDate"))
    admission = EntitySet("admission", {"visit": F.col("id")}, texts("VisitReason", "providerNames", "NPI") | typed("visitDate", "Age"))
    findings = texts("Symptoms", "BloodPressure", "DrugPresent", "DrugType", "DrugRoute", "DrugFreq", "Seizure", "ChestPain", "AbdominalPain", "currentMedication")
    assessment = EntitySet("assessment", {"visit": F.col("id")}, findings | typed("Temperature", "LastUsed"))
    return Graph(
        {e.name: build_entity_set([(rows, [e])]) for e in (patient, admission, assessment)},
        {name: build_edge_set([(rows, [EdgeSet(name, patient, end)])]) for name, end in (("admitted_in", admission), ("assessed_in", assessment))},
    )


HEALTH_TYPES = {**dict.fromkeys(("BirthDate", "visitDate", "LastUsed"), ISO_DATE), "Age": WHOLE, "Temperature": NUMBER}


# What the edge sets of a justice graph may join; a caller may pass rules of its own.
JUSTICE_RULES = (
    EdgeRule("appears_in_incident", ["person"], ["incident"]),
    EdgeRule("charged_with", ["person"], ["charge"]),
    EdgeRule("arrested_in", ["person"], ["arrest"]),
    EdgeRule("appears_in_booking", ["person"], ["booking"]),
    EdgeRule("appears_in_case", ["person"], ["case"]),
    *(EdgeRule(f"{role}_by", ["person"], ["officer"]) for role in ("arrested", "transported", "released")),
)
# The same for edges that name their types in one table.
EDGE_TYPES = (
    EdgeRule("arrested_in", ["person"], ["arrest"]),
    EdgeRule("charged_with", ["person"], ["charge"]),
    EdgeRule("arrested_by", ["person"], ["officer"]),
    EdgeRule("appears_in", ["person", "officer"], ["incident", "booking", "case"]),
)


def checked_graph(graph: Graph, rules: Sequence[EdgeRule]) -> tuple[Graph, DataFrame]:
    """(``graph`` without the edges that break a rule, those edges with their set and fault)."""
    kept, broken = {}, None
    for name, edges in graph.edges.items():
        kept[name], own = split_by_rules(edges.withColumn("edge_set", F.lit(name)), rules)
        kept[name] = kept[name].drop("edge_set")
        own = own.select("edge_set", "src_set", "src_id", "dst_set", "dst_id", "fault")
        broken = own if broken is None else broken.union(own)
    return Graph(graph.entities, kept), broken


def edge_type_check(edges: DataFrame, rules: Sequence[EdgeRule] = EDGE_TYPES, out: str | None = None) -> DataFrame:
    """Publish the edges (edge_set, src_type, src_id, dst_type, dst_id) that keep the rules and return the others.

    Edges that break a rule are set aside with their fault under ``out``, beside those published.
    """
    spark = edges.sparkSession
    root = out or new_run_dir(spark, "edge_type_check")
    kept, broken = split_by_rules(edges.distinct(), rules, src="src_type", dst="dst_type")
    write_all([(kept, f"{root}/edges"), (broken, f"{root}/quarantine")])
    return spark.read.parquet(f"{root}/quarantine")


def typed_graph(spark: SparkSession, base: str, table: str, types: Mapping[str, Declared], row_ref: str, build, rules: Sequence[EdgeRule] = ()) -> DataFrame:
    """Type a table once, write that, and build and write all sets from it; edges that break a rule are set aside."""
    use_utc(spark)
    root = new_run_dir(spark, table)
    ready, rejects = conform(read_table(spark, base, table), types, row_ref, table)
    ready.write.parquet(f"{root}/typed")
    graph, aside = build(spark.read.parquet(f"{root}/typed")), {"rejects": rejects}
    if rules:
        graph, aside["quarantine"] = checked_graph(graph, rules)
    return write_graph(spark, graph, f"{root}/graph", aside)


def justice_record_graph(spark: SparkSession, base: str) -> DataFrame:
    """Officers, people, incidents, charges, arrests, bookings and cases of a justice extract, with eight edge sets."""
    return typed_graph(spark, base, JUSTICE, JUSTICE_TYPES, "ChargeID", justice_graph, JUSTICE_RULES)


def health_visit_graph(spark: SparkSession, base: str) -> DataFrame:
    """Patients, admissions and assessments of a health visit extract, with an edge set to each."""
    return typed_graph(spark, base, HEALTH, HEALTH_TYPES, "id", health_graph)
