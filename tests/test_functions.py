"""Column functions on small rows built here, odd rows included."""

import datetime as dt

from pyspark.sql import functions as F

from blotter.functions import dates, numbers
from blotter.functions.addresses import standard_address, street_parts, trailing_coordinates
from blotter.functions.identifiers import case_stem, entity_id, officer_id, phone_digits
from blotter.functions.names import (free_text_parts, is_organisation, last_first_all_middles, last_first_one_middle,
                                     suffixes, without_suffixes, first_middle_last)
from blotter.functions.text import clean, collapse, strip


def one_col(spark, values, name="v"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_strip_clean_collapse(spark):
    rows = one_col(spark, [" a\t", "\n", None, "a  b\t c"]).select(strip("v"), clean("v"), collapse("v")).collect()
    assert [tuple(r) for r in rows] == [("a", "a", "a"), ("", None, ""), (None, None, None), ("a  b\t c", "a  b\t c", "a b c")]


def test_agency_layouts_and_year_window(spark):
    df = one_col(spark, ["1/2/15", "12/31/29 23:59", "01/02/30", "1/2/2015", "11/23/2016 11:00:01 PM",
                         "2016-08-16 12:13:45.000", "13/45/2015", "garbage", None])
    got = [r[0] for r in df.select(dates.parse_wall("v", dates.AGENCY_LAYOUTS)).collect()]
    assert got == [dt.datetime(2015, 1, 2), dt.datetime(2029, 12, 31, 23, 59), dt.datetime(1930, 1, 2),
                   dt.datetime(2015, 1, 2), dt.datetime(2016, 11, 23, 23, 0, 1), dt.datetime(2016, 8, 16, 12, 13, 45),
                   None, None, None]


def test_fixed_offset_and_named_zone(spark):
    df = one_col(spark, ["2016-01-01 10:00:00", "2016-07-01 10:00:00.0"])
    got = df.select(dates.parse_instant("v", dates.AGENCY_LAYOUTS + dates.DISPATCH_LAYOUTS, "-06:00"),
                    dates.dispatch_instant("v")).collect()
    assert got[0][0] == dt.datetime(2016, 1, 1, 16) and got[0][1] == dt.datetime(2016, 1, 1, 16)
    assert got[1][0] == dt.datetime(2016, 7, 1, 16) and got[1][1] == dt.datetime(2016, 7, 1, 15)  # daylight saving


def test_jail_layouts_mixed_case_months(spark):
    df = one_col(spark, ["27-Jun-74", "27-JUN-74", "27-jun-74", "01/02/2015", "01/02/2015 13:05:00", "1/2/2015"])
    got = [r[0] for r in df.select(dates.parse_wall("v", dates.JAIL_LAYOUTS)).collect()]
    assert got[:3] == [dt.datetime(1974, 6, 27)] * 3
    assert got[3:5] == [dt.datetime(2015, 1, 2), dt.datetime(2015, 1, 2, 13, 5)]
    assert got[5] is None


def test_with_walls_placeholders_are_not_failures(spark):
    df = one_col(spark, ["0", "#", "-1", " ", "bad", "1/2/15"], "d")
    out = dates.with_walls(df, {"w": ("d", dates.AGENCY_LAYOUTS)}, placeholders=("0", "-1")).select("w", "w_failed").collect()
    assert [r.w_failed for r in out] == [False, False, False, False, True, False]
    assert out[-1].w == dt.datetime(2015, 1, 2)


def test_free_text_names(spark):
    df = one_col(spark, ["DOE, JANE ANN MAY", "JANE ANN DOE", "CHER", "123 JANE DOE", "ENGINE 4", "ACME INC", "UNKNOWN",
                         "", None, "AT&T STORE", "UIHC STAFF"])
    rows = df.select(free_text_parts("v").alias("p")).select("p.*").collect()
    assert tuple(rows[0]) == (False, "JANE", ["ANN", "MAY"], "DOE")
    assert tuple(rows[1]) == (False, "JANE", ["ANN"], "DOE")
    assert tuple(rows[2]) == (False, "CHER", [], "CHER")
    assert tuple(rows[3]) == (False, "JANE", [], "DOE")
    assert rows[4].is_org and rows[4].first_name is None
    assert rows[5].is_org
    assert tuple(rows[7]) == (False, None, None, None)
    assert rows[9].is_org
    assert not rows[10].is_org  # UI only as a whole word


def test_comma_names(spark):
    df = one_col(spark, ["DOE, JANE ANN MAY", "DOE", "DOE,J", "DOE,JANE,X", "DOE JR., VICTOR", "DOE, VICTOR", "DOE, JANE III",
                         "DOE, J"])
    one = [tuple(r) for r in df.select(last_first_one_middle("v").alias("p")).select("p.*").collect()]
    assert one[0] == ("JANE", "ANN", "DOE") and one[1] == (None, None, "DOE") and one[2] == (None, None, "DOE")
    assert one[7] == ("J", None, "DOE")  # the part ' J' is two characters before stripping
    assert one[3] == ("JANE", None, "DOE")
    allm = [tuple(r) for r in df.select(last_first_all_middles("v").alias("p")).select("p.*").collect()]
    assert allm[0] == ("JANE", "ANN MAY", "DOE")
    sx = df.select(suffixes("v"), last_first_all_middles(without_suffixes("v")).alias("p")).collect()
    assert sx[4][0] == ["JR."] and tuple(sx[4][1]) == ("VICTOR", None, "DOE")
    assert sx[5][0] == [] and tuple(sx[5][1]) == ("VICTOR", None, "DOE")
    assert sx[6][0] == ["III"]


def test_first_middle_last(spark):
    rows = [tuple(r) for r in one_col(spark, ["JANE ANN DOE", "JANE DOE", "CHER", "A  B   C D"]).select(
        first_middle_last("v").alias("p")).select("p.*").collect()]
    assert rows == [("JANE", "ANN", "DOE"), ("JANE", None, "DOE"), ("CHER", None, "CHER"), ("A", "B", "D")]


def test_street_parts(spark):
    df = one_col(spark, ["12 OAK ST", "OAK/ELM", "HOMELESS", "OAK ST", "12 OAK ST [REAR]", "LAT: 40.1 LON: -95.3"])
    rows = [tuple(r) for r in df.select(street_parts("v").alias("p")).select("p.*").collect()]
    assert rows[0] == ("12", "OAK ST", "ST")
    assert rows[1] == (None, "OAK/ELM", None)
    assert rows[2] == (None, "HOMELESS", None)
    assert rows[3] == (None, "OAK ST", "ST")
    assert rows[4] == ("12", "OAK ST [REAR]", "[REAR]")
    assert rows[5] == (None, "LAT: 40.1 LON: -95.3", None)


def test_standard_address_and_key(spark):
    rows = [tuple(r) for r in one_col(spark, ["Oak/Elm", "12 Oak St,apt 4", "12 oak st,  APT 4"]).select(
        standard_address("v").alias("a")).select("a.*").collect()]
    assert rows[0] == (None, "Oak & Elm", "OAK&ELM")
    assert rows[1] == ("12 OAK ST, APT 4", None, "12OAKST,APT4")
    assert rows[2][2] == rows[1][2]


def test_trailing_coordinates(spark):
    rows = [tuple(r) for r in one_col(spark, ["A\nB\n(40.5, -95.25)", "A\nB", "A (1, 2) x", "(0.0, 0.0)"]).select(
        trailing_coordinates("v").alias("c")).select("c.*").collect()]
    assert rows == [(40.5, -95.25), (None, None), (None, None), (0.0, 0.0)]


def test_identifiers(spark):
    df = one_col(spark, ["(555) 038-1940", "17-123-AR", "2017-1-1A", "X_1042", " x_7 ", "", None])
    rows = df.select(phone_digits("v"), case_stem("v"), officer_id("v")).collect()
    assert rows[0][0] == "5550381940"
    assert rows[1][1] == "17-123" and rows[2][1] == "2017-1-1A"
    assert rows[3][2] == "1042" and rows[4][2] == "7" and rows[5][2] is None and rows[6][2] is None


def test_entity_ids_never_collide_by_concatenation_or_null(spark):
    df = spark.createDataFrame([("1", "23"), ("12", "3"), (None, "x"), ("N", "x"), ("null", "x"), ("1", "23"), (None, None)],
                               "a string, b string")
    ids = [r[0] for r in df.select(entity_id("t", F.col("a"), F.col("b"))).collect()]
    assert ids[0] == ids[5]
    assert len(set(ids[:5])) == 5
    assert ids[6] is None
    other_set = df.select(entity_id("u", F.col("a"), F.col("b"))).first()[0]
    assert other_set != ids[0]


def test_numbers_and_flags(spark):
    df = one_col(spark, ["34", "34.0", "-3.7", "UNK", " 7 ", "99999999999", "1e5", None])
    rows = [tuple(r) for r in df.select(numbers.strict_int("v"), numbers.lenient_int("v"), numbers.as_double("v")).collect()]
    assert rows[:5] == [(34, 34, 34.0), (None, 34, 34.0), (None, -3, -3.7), (None, None, None), (7, 7, 7.0)]
    assert rows[5] == (None, None, 99999999999.0) and rows[6] == (None, None, None) and rows[7] == (None, None, None)
    flags = one_col(spark, ["Y", "yes", " TRUE", "0", "CELL", None]).select(
        numbers.bool_tokens("v"), numbers.bool_true_only("v"), numbers.bool_present("v")).collect()
    assert [tuple(r) for r in flags] == [(None, False, True), (True, True, True), (True, True, True),
                                         (False, False, True), (None, False, True), (None, None, False)]


def test_is_organisation_whole_words(spark):
    rows = [r[0] for r in one_col(spark, ["FIREHOUSE", "FIRE 4", "fire", "MEMSTER", "EMS", "LP GAS"]).select(
        is_organisation("v")).collect()]
    assert rows == [False, True, True, False, True, True]
