"""Property-based checks of the CSV round trip and the geography key."""

from __future__ import annotations

import os
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from marketlake.functions.expressions import geokey
from marketlake.operators.silver import snake_case
from marketlake.sources.csv import csv_scan, csv_write, text_schema

# Any text except a lone NUL character, which the reader uses as its NULL marker.
free_text = st.one_of(
    st.none(),
    st.text(st.characters(blacklist_categories=("Cs",)), max_size=40).filter(
        lambda s: s != "\x00"
    ),
)

SETTINGS = settings(max_examples=15, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(free_text, min_size=1, max_size=12))
def test_csv_round_trip_keeps_every_value(spark, values):
    rows = [(f"k{i}", v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "k string, v string")
    path = os.path.join(tempfile.mkdtemp(prefix="run-prop-"), "csv")
    csv_write(df, path)
    back = csv_scan(spark, path, text_schema(["k", "v"]))
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)


field = st.one_of(st.none(), st.text(max_size=6))


@SETTINGS
@given(st.lists(st.tuples(field, field, field), min_size=2, max_size=20, unique=True))
def test_geokey_separates_distinct_triples(spark, triples):
    df = spark.createDataFrame(triples, "zip_prefix string, city string, state string")
    keys = [r.k for r in df.select(geokey("zip_prefix", "city", "state").alias("k")).collect()]
    assert len(set(keys)) == len(triples)


@given(st.text(max_size=30))
def test_snake_case_is_idempotent(name):
    once = snake_case(name)
    assert snake_case(once) == once
