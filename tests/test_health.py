"""Jobs that match health, police and jail records by name and birth date, against plain Python over the same rows."""

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest

from blotter.plans import health, jail, people

SUFFIXES = {"JR", "JR.", "SR", "SR.", "I", "II", "III", "IV", "V", "VI"}


def table(spark, folder, name):
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def last_name(text):
    found = (text or "").upper().split()
    return " ".join(found[:-1] if found and found[-1] in SUFFIXES else found)


def iso(text):
    try:
        return dt.datetime.strptime((text or "").strip(), "%Y-%m-%d").date()
    except ValueError:
        return None


def jail_key(row):
    last, _, first = (row.JName or "").partition(",")
    return last_name(last), (first.upper().split() or [""])[0], row.birth_date


def health_key(row):
    return last_name(row.LastName), " ".join((row.FirstName or "").upper().split()), iso(row.BirthDate)


def booked(spark, folder):
    return jail.with_booking_times(table(spark, folder, "jail_bookings")).collect()


def test_visit_booking_followups(spark, sf01, odd_dir):
    for folder in (sf01, odd_dir):
        days, latest = defaultdict(set), dt.date.min
        for r in booked(spark, folder):
            if r.booked_in:
                days[jail_key(r)].add(r.booked_in.date())
                latest = max(latest, r.booked_in.date())
        counts = defaultdict(lambda: [0, 0])
        for r in {r.id: r for r in table(spark, folder, "health_visits").collect()}.values():
            day, person = iso(r.visitDate), health_key(r)
            if day and all(person) and day <= latest - dt.timedelta(30):
                own = counts[(r.VisitReason or "").strip().upper() or None]
                own[0] += 1
                own[1] += any(1 <= (b - day).days <= 30 for b in days[person])
        got = {r.reason: [r.visits, r.followed] for r in health.visit_booking_followups(spark, folder).collect()}
        assert got == dict(counts) and got


def test_research_release(spark, sf01, odd_dir):
    for folder in (sf01, odd_dir):
        def text(value):
            return (value or "").strip().upper() or None

        rows, patients = [], defaultdict(set)
        for r in {r.id: r for r in table(spark, folder, "health_visits").collect()}.values():
            born, seen = iso(r.BirthDate), iso(r.visitDate)
            traits = born and born.year // 10 * 10, text(r.Sex), text(r.Race)
            rows.append((text(r.SubjectIdentification), seen and seen.year, text(r.VisitReason), text(r.DrugType), traits))
            patients[traits].add(rows[-1][0])
        hidden = {t for t, own in patients.items() if len(own - {None}) < 5}
        want = Counter((year, reason, drug, *((None,) * 3 if t in hidden else t), t in hidden) for _, year, reason, drug, t in rows)
        released = health.research_release(spark, folder, "made up for this test").collect()
        assert Counter((r.visit_year, r.reason, r.drug, r.birth_decade, r.sex, r.race, r.hidden) for r in released) == want
        # Codes stand for patients one to one: as many visits for each code as for its patient.
        assert sorted(Counter(r.patient for r in released if r.patient).values()) == sorted(Counter(r[0] for r in rows if r[0]).values())
        again, other = (health.research_release(spark, folder, s).select("patient").distinct().collect() for s in ("made up for this test", "another"))
        assert {r.patient for r in released} == {r.patient for r in again}
        assert {r.patient for r in released} & {r.patient for r in other} <= {None}
    with pytest.raises(ValueError):
        health.research_release(spark, odd_dir, "")


def test_secret_stays_out_of_the_plan(spark, odd_dir):
    plan = health.research_release(spark, odd_dir, "made-up-secret")._jdf.queryExecution().toString()
    assert "made-up-secret" not in plan


def test_link_review_scores(spark, sf01, odd_dir):
    for folder in (sf01, odd_dir):
        theirs, numbers = defaultdict(set), set()
        keys = people.dispatch_match_keys(table(spark, folder, "dispatch_persons")).collect()
        for r in keys:
            if r.mni:
                numbers.add(r.mni)
                theirs[r.last, r.first, r.birth_date].add(r.mni)
        people_of, linked = defaultdict(set), defaultdict(set)
        for r in booked(spark, folder):
            number, police = (r.MNI_No or "").strip(), (r.Arrest_Agency or "").strip().upper() or None
            if number:
                people_of[police] |= {number} & numbers
                linked[police] |= {(number, other) for other in theirs[jail_key(r)]} if all(jail_key(r)) else set()
        want = {}
        for police, own in people_of.items():
            correct = sum(a == b for a, b in linked[police])
            n = len(linked[police])
            want[police] = (len(own), n, correct, len(own) - correct, correct / n if n else None, correct / len(own) if own else None)
        got = {r.agency: tuple(r)[1:] for r in people.link_review_scores(spark, folder).collect()}
        assert got == want
        assert any(r[2] for r in want.values())


def test_numbers_with_several_names_link_once(spark, tmp_path):
    """Made-up rows: numbers 1 and 2 share two names, so each pair of them meets twice and counts once."""
    names = ["DOE, ANN", "ROE, ANN"]
    jail_rows = [(i, n, m, "01/02/1990", "01/02/2020", None, "pd") for i, (n, m) in enumerate((n, m) for n in names for m in "12")]
    spark.createDataFrame(jail_rows, "Jail_ID long, JName string, MNI_No string, DOB string, Date_In string, Date_Out string, Arrest_Agency string").write.parquet(f"{tmp_path}/jail_bookings.parquet")
    dispatch = [(n, m, " 01/02/1990 ") for n in names for m in "12"] + [("Smith JR", "3", "01/02/1990")]
    spark.createDataFrame(dispatch, "OName string, MNI_No string, DOB string").write.parquet(f"{tmp_path}/dispatch_persons.parquet")
    assert [tuple(r) for r in people.link_review_scores(spark, str(tmp_path)).collect()] == [("PD", 2, 4, 2, 0, 0.5, 1.0)]


def test_suffix_alone_is_no_last_name(spark):
    rows = spark.createDataFrame([("Ann Smith JR", "1", None), ("JR, Ann", "2", None)], "OName string, MNI_No string, DOB string")
    assert [r.last for r in people.dispatch_match_keys(rows).collect()] == [None, None]
