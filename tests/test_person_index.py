"""The master person index against plain Python over the same rows."""

import datetime as dt
import os
import re
from collections import defaultdict

from blotter.operators.components import component_labels
from blotter.plans import people
from blotter.plans.people import master_person_index


def plain(spark, folder):
    def rows(table, column=None):
        found = [r.asDict(recursive=True) for r in spark.read.parquet(os.path.join(folder, f"{table}.parquet")).collect()]
        return [r[column] for r in found if r[column]] if column else found

    def born(text, kind):
        text = (text or "").strip()
        try:
            if kind == "iso":
                return dt.datetime.strptime(text, "%Y-%m-%d").date() if re.fullmatch(r"\d{4}-\d\d-\d\d", text) else None
            month, day, year = map(int, re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4})" if kind == "long" else r"(\d{1,2})/(\d{1,2})/(\d\d)", text).groups())
            return dt.date(year if kind == "long" else year + (1900 if year >= 30 else 2000), month, day)
        except (ValueError, AttributeError):
            return None

    columns = "SubjectIdentification", "SocialSecurityNumber", "LastName", "FirstName", "BirthDate"
    sources = [("justice", rows("justice_records"), columns, "long"), ("health", rows("health_visits"), columns, "iso")]
    sources.append(("county", rows("police_files", "county_bookings"), ("insno_a", "ssno", "l_name", "f_name", "dt_ob"), "short"))
    above = {}

    def top(x):
        while above.setdefault(x, x) != x:
            x = above[x]
        return x

    for source, found, (person, ssn, last, first, birth), kind in sources:
        for r in found:
            if not (r[person] or "").strip():
                continue
            me = (source, r[person].strip())
            top(me)
            number = re.sub(r"[-\s]", "", r.get(ssn) or "")
            name = tuple(" ".join((r[c] or "").upper().split()) for c in (last, first)) + (born(r[birth], kind),)
            for trait in [number] * bool(re.fullmatch("[0-9]{9}", number)) + [name] * all(name):
                above[top(("~", trait))] = top(me)
    groups = defaultdict(list)
    for x in above:
        if x[0] != "~":
            groups[top(x)].append(x)
    return sorted((*x, *min(g), len(g)) for g in groups.values() for x in g)


def test_equals_plain_python(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        want = plain(spark, folder)
        assert sorted(map(tuple, master_person_index(spark, folder).collect())) == want
        assert max(r[-1] for r in want) > 1


def test_only_shared_traits_link_people(spark, tmp_path, monkeypatch):
    # Made-up people: three share a name and birth date, one of them a number with nobody.
    row = "SubjectIdentification string, SocialSecurityNumber string, LastName string, FirstName string, BirthDate string"
    spark.createDataFrame([("1", "123-45-6789", "Doe", "Ann", "1/2/1980"), ("2", None, "DOE", "ann", "1/2/1980"), ("3", None, "Roe", "Bo", "3/4/1990")], row).write.parquet(f"{tmp_path}/justice_records.parquet")
    spark.createDataFrame([("9", None, "doe", "Ann", "1980-01-02")], row).write.parquet(f"{tmp_path}/health_visits.parquet")
    spark.createDataFrame([], "county_bookings struct<insno_a: string, ssno: string, l_name: string, f_name: string, dt_ob: string>").write.parquet(f"{tmp_path}/police_files.parquet")
    edges = []
    monkeypatch.setattr(people, "component_labels", lambda e: edges.extend((r.src, r.dst) for r in e.select("src", "dst").collect()) or component_labels(e))
    got = sorted(map(tuple, people.master_person_index(spark, str(tmp_path)).collect()))
    assert got == [("health", "9", "health", "9", 3), ("justice", "1", "health", "9", 3), ("justice", "2", "health", "9", 3), ("justice", "3", "justice", "3", 1)]
    assert {e for e in edges if e[0] != e[1]} == {("justice:1", "health:9"), ("justice:2", "health:9")}
