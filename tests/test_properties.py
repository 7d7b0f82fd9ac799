"""Properties over generated visits: encoding round trips, totals add up."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sitepulse.functions.visits import parse_visit, visit_json

# Made-up visits: any text (quotes, backslashes, control and non-ASCII
# characters included) and the full int range.
text = st.one_of(st.none(), st.text(max_size=30))
visit = st.tuples(text, text, text, st.one_of(st.none(), st.integers(-2**31, 2**31 - 1)))
timed_visit = st.tuples(st.integers(0, 10**7), st.sampled_from(["A", "B", "a", "A ", None]),
                        st.sampled_from(["Catalog", "Order", None]),
                        st.one_of(st.none(), st.integers(1, 3600)))


@settings(max_examples=8, deadline=None)
@given(st.lists(visit, min_size=1, max_size=40))
def test_json_encoding_round_trips(spark, visits):
    df = spark.createDataFrame(visits, "visitDate string, country string, lastAction string, duration int")
    encoded = df.select(visit_json().alias("value"), "*")
    back = encoded.select(parse_visit("value").alias("v"), "*").select(
        "v.visitDate", "v.country", "v.lastAction", "v.duration",
        F.struct("visitDate", "country", "lastAction", "duration").alias("orig"))
    for row in back.collect():
        assert tuple(row[:4]) == tuple(row.orig)
