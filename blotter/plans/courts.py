"""Court records: defendants (keyed by name, gender, race and birth date), cases and charges.

A charge appears in the defendant file (with its case) and as one to three
detail rows in the charge file, some of them stubs holding only the charge
number. All mentions merge into one charge entity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions import dates
from blotter.functions.identifiers import entity_id
from blotter.functions.names import first_middle_last, surname_first
from blotter.functions.text import clean, clean_collapsed, strip
from blotter.operators.graph import EdgeSet, EntitySet, Graph, build_edge_set, build_entity_set, write_graph
from blotter.operators.repair import numbered_copies
from blotter.session import new_run_dir, use_utc, written
from blotter.sources.files import read_table

DEFENDANTS, CHARGES = "court_defendants", "court_charges"


def defendant_key() -> dict[str, Column]:
    """Name (upper-cased, white space collapsed), gender, race and birth date; blank parts are null."""
    return {"name": F.upper(clean_collapsed("Defendant_Name")), "gender": clean("Gender"), "race": clean("Race"),
            "dob": clean("DOB")}


def _any_part(key: dict[str, Column]) -> Column:
    return F.coalesce(*key.values()).isNotNull()


def entity_ids(spark: SparkSession, base: str) -> DataFrame:
    """A repeatable id per distinct defendant key; rows with a wholly null key are counted and written aside."""
    df = read_table(spark, base, DEFENDANTS)
    key = defendant_key()
    keyed = df.select(*[c.alias(n) for n, c in key.items()])
    root = new_run_dir(spark, "entity_ids")
    keyed.agg(F.count_if(F.coalesce(*[F.col(n) for n in key]).isNull()).alias("rows_without_key")).write.parquet(
        f"{root}/null_keys")
    ids = keyed.filter(F.coalesce(*[F.col(n) for n in key]).isNotNull()).distinct()
    return ids.withColumn("entity_id", entity_id("defendant", *[F.col(n) for n in key]))


def defendant_case_counts(spark: SparkSession, base: str) -> DataFrame:
    """Distinct cases and charges per defendant key (null parts match each other)."""
    df = read_table(spark, base, DEFENDANTS)
    key = defendant_key()
    return (
        df.select(*[c.alias(n) for n, c in key.items()], clean("Case").alias("case"), clean("ATN").alias("atn"))
        .filter(F.coalesce(*[F.col(n) for n in key]).isNotNull())
        .groupBy(*key)
        .agg(F.count_distinct("case").alias("cases"), F.count_distinct("atn").alias("charges"))
    )


def defendant_name_parts(spark: SparkSession, base: str) -> DataFrame:
    """First-name-first defendant names split into first, middle (word 1 of three or more) and last."""
    names = read_table(spark, base, DEFENDANTS).select(strip("Defendant_Name").alias("name")).filter("name is not null").distinct()
    return names.withColumn("p", first_middle_last("name")).select("name", "p.first_name", "p.middle_name", "p.last_name")


def court_charge_entities(spark: SparkSession, base: str) -> DataFrame:
    """Every mention of a charge merged: cases from the defendant file, pleas and outcomes from detail rows."""
    d = read_table(spark, base, DEFENDANTS).select(
        clean("ATN").alias("atn"), clean("Case").alias("case"), *[F.lit(None).cast("string").alias(c) for c in
                                                                 ("plea", "dispo", "description", "severity")])
    c = read_table(spark, base, CHARGES).select(
        clean("ATN").alias("atn"), F.lit(None).cast("string").alias("case"), clean("Plea").alias("plea"),
        clean("Dispo").alias("dispo"), clean("Description").alias("description"), clean("Severity").alias("severity"))
    return (
        d.unionByName(c).filter("atn is not null").groupBy("atn")
        .agg(F.sort_array(F.collect_set("case")).alias("cases"), F.sort_array(F.collect_set("plea")).alias("pleas"),
             F.sort_array(F.collect_set("dispo")).alias("dispositions"),
             F.sort_array(F.collect_set("description")).alias("descriptions"),
             F.sort_array(F.collect_set("severity")).alias("severities"))
    )


def defendant_set():
    return EntitySet("defendant", key=defendant_key(), props={"names": strip("Defendant_Name")})
def case_set():
    return EntitySet("case", key={"case": clean("Case")})
def charge_set():
    return EntitySet("charge", key={"atn": clean("ATN")})
def charge_detail_set():
    return EntitySet("charge", key={"atn": clean("ATN")},
                              props={"plea": clean("Plea"), "disposition": clean("Dispo"), "description": clean("Description"),
                                     "severity": clean("Severity"), "incident_date": clean("Incident_Date"),
                                     "referral_date": clean("Referral_Date"), "status": clean("Charge_Status")})


def court_graph(defendants: DataFrame, charges: DataFrame) -> Graph:
    """Defendants, cases and charges with appears-in, charged-with and charge-of edges; stubs merge with details."""
    return Graph(
        entities={
            "defendant": build_entity_set([(defendants, [defendant_set()])]),
            "case": build_entity_set([(defendants, [case_set()])]),
            "charge": build_entity_set([(defendants, [charge_set()]), (charges, [charge_detail_set()])]),
        },
        edges={
            "appears_in": build_edge_set([(defendants, [EdgeSet("appears_in", defendant_set(), case_set())])]),
            "charged_with": build_edge_set([(defendants, [EdgeSet("charged_with", charge_set(), case_set())])]),
            "charge_of": build_edge_set([(defendants, [EdgeSet("charge_of", charge_set(), defendant_set())])]),
        },
    )


def court_case_graph(spark: SparkSession, base: str) -> DataFrame:
    """Build and write the court graph; one row per written set with its distinct ids."""
    g = court_graph(read_table(spark, base, DEFENDANTS), read_table(spark, base, CHARGES))
    return write_graph(spark, g, new_run_dir(spark, "court_case_graph"))


def prosecutor_referral_graph(referrals: DataFrame, out: str | None = None) -> DataFrame:
    """Add referrals (da_case, defendant, referred) to the court data and return one row per referral.

    No key identifies a defendant, so each row makes its own; its id comes from the row's content and,
    for equal rows, their number, and is the same on every run. Rows of one case number share a case.
    Writes the case and defendant tables and the edges between them.
    """
    spark = referrals.sparkSession
    use_utc(spark)
    root = out or new_run_dir(spark, "prosecutor_referral_graph")
    rows = numbered_copies(referrals.select("da_case", "defendant", "referred"))
    dated = dates.with_walls(rows, {"day": ("referred", dates.JAIL_LAYOUTS)}, placeholders=dates.JAIL_PLACEHOLDERS)
    dated = dated.withColumn("name", surname_first("defendant"))
    row_key = F.sha2(F.to_json(F.struct("da_case", "defendant", "referred", "copy")), 256)
    typed = written(dated.select(row_key.alias("row_key"), clean("da_case").alias("da_case"), F.to_date("day").alias("referred"), "name.*"), f"{root}/referrals")

    names = {n: F.col(n) for n in ("first_name", "middle_name", "last_name")}
    defendant = EntitySet("defendant", {"row_key": F.col("row_key")}, names)
    case = EntitySet("case", {"da_case": F.col("da_case")}, {"referred": F.col("referred")})
    graph = Graph({e.name: build_entity_set([(typed, [e])]) for e in (case, defendant)}, {"appears_in": build_edge_set([(typed, [EdgeSet("appears_in", defendant, case)])])})
    write_graph(spark, graph, f"{root}/graph")
    return typed.select(entity_id("defendant", F.col("row_key")).alias("defendant_id"), "da_case", "referred", *names)


# DuckDB statements over the same Parquet tables that state these jobs' results independently.
DEFENDANT_CASE_COUNTS_SQL = r"""
WITH k AS (
  SELECT nullif(upper(regexp_replace(regexp_replace(Defendant_Name, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '') AS name,
         nullif(regexp_replace(Gender, '^\s+|\s+$', '', 'g'), '') AS gender,
         nullif(regexp_replace(Race, '^\s+|\s+$', '', 'g'), '') AS race,
         nullif(regexp_replace(DOB, '^\s+|\s+$', '', 'g'), '') AS dob,
         nullif(regexp_replace("Case", '^\s+|\s+$', '', 'g'), '') AS c,
         nullif(regexp_replace(ATN, '^\s+|\s+$', '', 'g'), '') AS a
  FROM court_defendants)
SELECT name, gender, race, dob, count(DISTINCT c) AS cases, count(DISTINCT a) AS charges
FROM k WHERE coalesce(name, gender, race, dob) IS NOT NULL GROUP BY name, gender, race, dob
"""

COURT_CHARGE_ENTITIES_SQL = r"""
WITH m AS (
  SELECT nullif(regexp_replace(ATN, '^\s+|\s+$', '', 'g'), '') AS atn,
         nullif(regexp_replace("Case", '^\s+|\s+$', '', 'g'), '') AS c,
         NULL AS p, NULL AS d, NULL AS s, NULL AS v FROM court_defendants
  UNION ALL
  SELECT nullif(regexp_replace(ATN, '^\s+|\s+$', '', 'g'), ''), NULL,
         nullif(regexp_replace(Plea, '^\s+|\s+$', '', 'g'), ''), nullif(regexp_replace(Dispo, '^\s+|\s+$', '', 'g'), ''),
         nullif(regexp_replace(Description, '^\s+|\s+$', '', 'g'), ''), nullif(regexp_replace(Severity, '^\s+|\s+$', '', 'g'), '')
  FROM court_charges)
SELECT atn,
       list_sort(list_distinct(list_filter(list(c), lambda x: x IS NOT NULL))) AS cases,
       list_sort(list_distinct(list_filter(list(p), lambda x: x IS NOT NULL))) AS pleas,
       list_sort(list_distinct(list_filter(list(d), lambda x: x IS NOT NULL))) AS dispositions,
       list_sort(list_distinct(list_filter(list(s), lambda x: x IS NOT NULL))) AS descriptions,
       list_sort(list_distinct(list_filter(list(v), lambda x: x IS NOT NULL))) AS severities
FROM m WHERE atn IS NOT NULL GROUP BY atn
"""

DEFENDANT_NAME_PARTS_SQL = r"""
WITH n AS (SELECT DISTINCT regexp_replace(Defendant_Name, '^\s+|\s+$', '', 'g') AS name FROM court_defendants
           WHERE Defendant_Name IS NOT NULL),
w AS (SELECT name, CASE WHEN name = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(name, '\s+') END AS ws FROM n)
SELECT name, ws[1] AS first_name, CASE WHEN len(ws) > 2 THEN ws[2] END AS middle_name,
       CASE WHEN len(ws) > 0 THEN ws[len(ws)] END AS last_name
FROM w
"""
