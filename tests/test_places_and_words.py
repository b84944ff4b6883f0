"""Distances, town names and complaint words against SQL and worked examples."""

from __future__ import annotations

import random
import statistics

import pytest

from marketlake.operators import complaints, geography
from marketlake.plans import reports
from tests.compare import assert_same_rows, duck

SQL = {
    "freight_by_distance": geography.FREIGHT_BY_DISTANCE_SQL,
    "town_spellings": geography.TOWN_SPELLINGS_SQL,
    "review_complaint_words": complaints.REVIEW_COMPLAINT_WORDS_SQL,
}


@pytest.mark.parametrize("sample", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_equals_sql(spark, request, name, sample):
    folder = request.getfixturevalue(sample)
    assert_same_rows(getattr(reports, name)(spark, folder), duck(folder), SQL[name])


def test_medians_are_exact(spark):
    draw = random.Random(8)
    rows = [(k, draw.choice([-1, 1]) * draw.random() ** 4 * 90, float(draw.randint(0, 3)))
            for k in "abbbbcc" for _ in range(draw.randint(1, 60))]
    rows += [("d", None, 1.0), ("d", float("nan"), 2.0), ("e", None, None), ("f", 1.0, 5.0), ("f", 2.0, 5.0)]
    found = {r.k: (r.x, r.y) for r in geography.exact_medians(spark.createDataFrame(rows, "k string, x double, y double"), "k", ["x", "y"]).collect()}
    assert set(found) == set("abcdf") and found["d"] == (None, 1.5)
    for key in "abcf":
        assert found[key] == tuple(statistics.median(r[i] for r in rows if r[0] == key) for i in (1, 2))


def test_spellings_share_the_most_frequent_name(spark):
    names = [" São  Paulo", "são paulo", "SAO PAULO ", "SAO PAULO ", "São\tPaulo", "Santos", "santos", None, "Öre", "Ore"]
    table = spark.createDataFrame([("SP", n) for n in names] + [("RJ", "sao paulo"), (None, "Santos")], "state string, city string")
    found = {(r.state, r.city): (r.rows, r.town) for r in geography.town_spellings(table, table.limit(0)).collect()}
    assert found == {("SP", n): (names.count(n), "SAO PAULO") for n in names[:5]} | {
        ("SP", "Santos"): (1, "Santos"), ("SP", "santos"): (1, "Santos"), ("SP", "Öre"): (1, "Ore"), ("SP", "Ore"): (1, "Ore"),
        ("RJ", "sao paulo"): (1, "sao paulo"), (None, "Santos"): (1, "Santos")}


def test_words_of_any_script(spark):
    schema = "review_id string, order_id string, review_score string, review_comment_title string, review_comment_message string"
    rows = [("1", "a", "1", "Péssimo!", "péssimo2x 界界 é"), ("1", "a", "1", "Péssimo!", "péssimo2x 界界 é"),
            ("2", "b", " 5.0", None, "X x"), ("3", "c", "n/a", "péssimo", None), ("4", "d", "2", "123", ""),
            ("5", "e", "99999999999999999999", "x", None)]
    found = {r.word: (r.reviews, r.low_reviews, r.lift) for r in complaints.review_complaint_words(spark.createDataFrame(rows, schema)).collect()}
    assert found == {"péssimo": (1, 1, 3.0), "界界": (1, 1, 3.0), "é": (1, 1, 3.0), "x": (3, 1, 1.0)}
    assert complaints.review_complaint_words(spark.createDataFrame([], schema)).count() == 0
    assert [r.lift for r in complaints.review_complaint_words(spark.createDataFrame(rows[2:3], schema)).collect()] == [None]
