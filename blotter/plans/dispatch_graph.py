"""The dispatch graph and the dispatch mirror: the four dispatch extracts as graph sets or typed tables.

Graph: calls, people, personnel, units, zones, addresses, contacts and vehicles,
with works-as, occurred-at, zoned-within, received-by, appears-in,
contact-given, contacted-at and involved-in edges. Person rows are routed by
whether they name a person and whether they describe a vehicle; each set is one
shuffle that merges repeats and versions into one row per id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions import dates, numbers
from blotter.functions.addresses import standard_address
from blotter.functions.codes import PERSON_ROLES, RACE_LETTERS, recode
from blotter.functions.identifiers import officer_id, phone_digits
from blotter.functions.names import free_text_parts
from blotter.functions.text import clean, clean_collapsed, clean_upper
from blotter.operators.conform import reject_rows
from blotter.operators.filters import cutoff_midnight, wall_literal
from blotter.operators.graph import EdgeSet, EntitySet, Graph, build_edge_set, build_entity_set, write_all, write_graph
from blotter.plans.dispatch_common import CALLS, PERSONS, STAFF, UNITS, instant_of, wall, with_route
from blotter.session import new_run_dir, use_utc
from blotter.sources.files import read_table

AS_OF = dt.datetime(2017, 12, 31)


# The columns of each extract that the graph is made of.
CALL_COLUMNS = "Dis_ID Dis_No CFS_DateTimeJanet TYPE_ID TYPE_CLASS Priority ClearedBy Case_Number ZONE_ID Dis_Zone LAddress LPhone Operator".split()
PERSON_COLUMNS = "ID Dis_ID OName DOB OAddress OPhone CellPhone OSex ORace SSN MNI_No Type MAKE MODEL LIC LIS VIN Color".split()
UNIT_COLUMNS = "Dispatch_Type_ID Dis_ID Unit OfficerID TimeDisp TimeComp Type_ID Disposition".split()


def _personnel(user: Column, officer: Column) -> EntitySet:
    return EntitySet("personnel", key={"system_user_id": user.cast("long"), "officer_id": officer})


def _person_of(personnel: EntitySet) -> EntitySet:
    """The person behind a personnel key; a part of its own keeps it apart from people who are known by an ID."""
    return EntitySet("person", key={"person_id": F.lit(None).cast("long"), **personnel.key})


def _works_as(personnel: EntitySet) -> EdgeSet:
    return EdgeSet("works_as", _person_of(personnel), personnel)


def staged_calls(calls: DataFrame) -> DataFrame:
    return calls.withColumns({"call_wall": wall("CFS_DateTimeJanet"), "addr": standard_address(clean("LAddress")),
                              "operator_id": numbers.strict_long("Operator")})


def staged_persons(persons: DataFrame) -> DataFrame:
    routed = with_route(persons)
    return routed.withColumns({
        "dob": dates.parse_date("DOB", dates.DISPATCH_DOB_LAYOUTS),
        "addr": standard_address(clean("OAddress")),
        "phone": clean(phone_digits(clean("OPhone"))),
        "parts": free_text_parts("OName"),
    })


def staged_units(units: DataFrame, staff: DataFrame) -> DataFrame:
    """Unit rows with their officer resolved to a staff user when the cleaned officer id matches one."""
    users = staff.groupBy(officer_id("OfficerId").alias("officer_key")).agg(F.min("SystemUserId").alias("unit_user")).filter("officer_key is not null")
    staged = units.withColumns({"officer_key": officer_id("OfficerID"), "disp_wall": wall("TimeDisp"), "comp_wall": wall("TimeComp")})
    return staged.join(users, "officer_key", "left")


def dispatch_graph_sets(staff: DataFrame, calls: DataFrame, units: DataFrame, persons: DataFrame,
                        stage_root: str | None = None):
    """(graph, rejects) of the dispatch extracts.

    With ``stage_root`` the parsed, routed and standardised inputs are written
    there once and every set is built from those tables, instead of re-deriving
    them per set; this also cuts the lineage each set's shuffle depends on.
    """
    c = staged_calls(calls.select(CALL_COLUMNS))
    p = staged_persons(persons.select(PERSON_COLUMNS))
    u = staged_units(units.select(UNIT_COLUMNS), staff)
    if stage_root:
        spark = calls.sparkSession
        write_all([(c, f"{stage_root}/calls"), (p, f"{stage_root}/persons"), (u, f"{stage_root}/units")])
        c, p, u = (spark.read.parquet(f"{stage_root}/{n}") for n in ("calls", "persons", "units"))

    call = EntitySet("call", key={"dis_id": F.col("Dis_ID")}, props={
        "dis_no": clean("Dis_No"), "call_time": instant_of(F.col("call_wall")), "type_id": clean("TYPE_ID"),
        "type_class": clean("TYPE_CLASS"), "priority": numbers.strict_int("Priority"), "cleared_by": clean("ClearedBy"),
        "case_number": clean("Case_Number")})
    zone = EntitySet("zone", key={"zone_id": clean("ZONE_ID")}, props={"beat": clean("Dis_Zone")})
    call_address = EntitySet("address", key={"address_key": F.col("addr.address_key")},
                             props={"text": F.coalesce("addr.street", "addr.intersection")})
    person_address = EntitySet("address", key={"address_key": F.col("addr.address_key")},
                               props={"text": F.coalesce("addr.street", "addr.intersection")}, where=F.col("is_person"))
    no_personnel = {"system_user_id": F.lit(None).cast("long"), "officer_id": F.lit(None).cast("string")}
    person = EntitySet("person", key={"person_id": F.col("ID"), **no_personnel}, where=F.col("is_person"), props={
        "name": clean_collapsed("OName"), "first_name": F.col("parts.first_name"), "last_name": F.col("parts.last_name"),
        "birth_date": F.col("dob"), "sex": clean("OSex"), "race": recode(clean("ORace"), RACE_LETTERS),
        "ssn": clean("SSN"), "mni": clean("MNI_No")})
    vehicle = EntitySet("vehicle", where=F.col("has_vehicle"),
                        key={k.lower(): clean_upper(k) for k in ("MAKE", "MODEL", "LIC", "LIS")},
                        props={"vin": clean_upper("VIN"), "color": clean_upper("Color")})
    call_contact = EntitySet("contact", key={"source": F.lit("call"), "source_id": F.col("Dis_ID")},
                             props={"phone": clean(phone_digits(clean("LPhone")))},
                             where=clean(phone_digits(clean("LPhone"))).isNotNull())
    person_contact = EntitySet("contact", key={"source": F.lit("person"), "source_id": F.col("ID")},
                               props={"phone": F.col("phone"), "cell": numbers.bool_tokens("CellPhone")},
                               where=F.col("phone").isNotNull())
    staff_personnel = _personnel(F.col("SystemUserId"), F.lit(None).cast("string"))
    operator = _personnel(F.col("operator_id"), F.lit(None).cast("string"))
    unit_officer = _personnel(F.col("unit_user"), F.when(F.col("unit_user").isNull(), F.col("officer_key")))
    unit = EntitySet("unit", key={"unit": clean_upper("Unit"), "dispatched": F.col("disp_wall"), "completed": F.col("comp_wall")},
                     props={"type_id": clean("Type_ID"), "disposition": clean("Disposition")})
    call_of_unit = EntitySet("call", key={"dis_id": F.col("Dis_ID")})
    call_of_person = EntitySet("call", key={"dis_id": F.col("Dis_ID")})

    staff_props = EntitySet("personnel", key=staff_personnel.key, props={
        "badge": officer_id("OfficerId"), "employee_id": officer_id("EmployeeId"), "title": clean("Title"),
        "first_name": clean("FirstName"), "last_name": clean("LastName")})

    graph = Graph(
        entities={
            "call": build_entity_set([(c, [call])]),
            "person": build_entity_set([(p, [person]), (staff, [_person_of(staff_personnel)]), (c, [_person_of(operator)]), (u, [_person_of(unit_officer)])]),
            "personnel": build_entity_set([(staff, [staff_props]), (c, [operator]), (u, [unit_officer])]),
            "unit": build_entity_set([(u, [unit])]),
            "zone": build_entity_set([(c, [zone])]),
            "address": build_entity_set([(c, [call_address]), (p, [person_address])]),
            "contact": build_entity_set([(c, [call_contact]), (p, [person_contact])]),
            "vehicle": build_entity_set([(p, [vehicle])]),
        },
        edges={
            "works_as": build_edge_set([(staff, [_works_as(staff_personnel)]), (c, [_works_as(operator)]), (u, [_works_as(unit_officer)])]),
            "occurred_at": build_edge_set([(c, [EdgeSet("occurred_at", call, call_address)])]),
            "zoned_within": build_edge_set([(c, [EdgeSet("zoned_within", call, zone)])]),
            "received_by": build_edge_set([(c, [EdgeSet("received_by", call, operator)])]),
            "appears_in": build_edge_set([
                (p, [EdgeSet("appears_in", person, call_of_person, props={"role": recode(clean("Type"), PERSON_ROLES, default="")})]),
                (u, [EdgeSet("appears_in", unit, call_of_unit)]),
            ]),
            "contact_given": build_edge_set([(c, [EdgeSet("contact_given", call_contact, call)]),
                                             (p, [EdgeSet("contact_given", person_contact, call_of_person)])]),
            "contacted_at": build_edge_set([(p, [EdgeSet("contacted_at", person, person_address)])]),
            "involved_in": build_edge_set([(p, [EdgeSet("involved_in", vehicle, call_of_person)])]),
        },
    )
    rejects = (
        reject_rows(c, CALLS, "call", F.col("Dis_ID"), [
            ("CFS_DateTimeJanet", F.col("CFS_DateTimeJanet"), clean("CFS_DateTimeJanet").isNotNull() & F.col("call_wall").isNull(), "not a date-time"),
            ("Priority", F.col("Priority"), clean("Priority").isNotNull() & numbers.strict_int("Priority").isNull(), "not an integer"),
        ])
        .unionByName(reject_rows(p, PERSONS, "person", F.col("ID"), [
            ("DOB", F.col("DOB"), clean("DOB").isNotNull() & F.col("dob").isNull(), "not a date"),
        ]))
        .unionByName(reject_rows(u, UNITS, "unit", F.col("Dispatch_Type_ID"), [
            ("TimeDisp", F.col("TimeDisp"), clean("TimeDisp").isNotNull() & F.col("disp_wall").isNull(), "not a date-time"),
            ("TimeComp", F.col("TimeComp"), clean("TimeComp").isNotNull() & F.col("comp_wall").isNull(), "not a date-time"),
        ]))
    )
    return graph, rejects


def dispatch_graph(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Read the four dispatch tables whole, write every entity and edge set and the rejects, then the manifest.

    Returns one row per written set: (set_name, kind, rows).
    """
    use_utc(spark)
    root = out or new_run_dir(spark, "dispatch_graph")
    graph, rejects = dispatch_graph_sets(read_table(spark, base, STAFF), read_table(spark, base, CALLS),
                                         read_table(spark, base, UNITS), read_table(spark, base, PERSONS),
                                         stage_root=f"{root}/_staged")
    return write_graph(spark, graph, root, extra={"rejects": rejects})


def typed(df: DataFrame, types: dict[str, Column]) -> DataFrame:
    """Every column of a table: those in ``types`` by their expression, other text trimmed with blanks as null."""
    return df.select(*(types.get(c, clean(c) if kind == "string" else F.col(c)).alias(c) for c, kind in df.dtypes))


def dispatch_mirror(spark: SparkSession, base: str, as_of: dt.datetime = AS_OF, days: int = 90,
                    out: str | None = None) -> DataFrame:
    """Typed, keyed copies of all staff and the last ``days`` of calls, unit assignments and persons.

    Calls and units are kept from local midnight of ``as_of - days``; persons are
    kept when their call happened strictly after ``as_of - days``. Returns the
    distinct keys written per table.
    """
    use_utc(spark)
    root = out or new_run_dir(spark, "dispatch_mirror")
    cutoff_day = wall_literal(cutoff_midnight(as_of, days))
    cutoff = wall_literal(as_of - dt.timedelta(days=days))
    staff = read_table(spark, base, STAFF)
    calls = read_table(spark, base, CALLS).withColumn("call_wall", wall("CFS_DateTimeJanet"))
    units = read_table(spark, base, UNITS).withColumn("rcvd_wall", wall("Timercvd"))
    persons = read_table(spark, base, PERSONS)
    kept_calls = calls.filter(F.col("call_wall") >= cutoff_day)
    kept_units = units.filter(F.col("rcvd_wall") >= cutoff_day)
    recent = calls.filter(F.col("call_wall") > cutoff).select("Dis_ID")
    kept_persons = persons.join(recent, "Dis_ID", "left_semi").select(persons.columns)
    moment = lambda name: instant_of(wall(name))
    tables = {
        "staff": (typed(staff, {c: officer_id(c) for c in ("OfficerId", "EmployeeId")}), "SystemUserId"),
        "calls": (typed(kept_calls.drop("call_wall"), {"CFS_DateTimeJanet": moment("CFS_DateTimeJanet"), "Priority": numbers.strict_int("Priority")}), "Dis_ID"),
        "units": (typed(kept_units.drop("rcvd_wall"), {"OfficerID": officer_id("OfficerID")} | {c: moment(c) for c in ("Timercvd", "TimeDisp", "TimeEnroute", "TimeArr", "TimeComp")}), "Dispatch_Type_ID"),
        "persons": (typed(kept_persons, {"OName": clean_collapsed("OName")}), "ID"),
    }
    counts = None
    for name, (df, key) in tables.items():
        df.write.mode("errorifexists").parquet(f"{root}/{name}")
        one = spark.read.parquet(f"{root}/{name}").agg(F.count_distinct(key).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows")
        counts = one if counts is None else counts.unionByName(one)
    return counts
