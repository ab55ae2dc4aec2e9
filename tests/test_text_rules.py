"""The year-text cast against a plain statement of its rule, on generated text."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from parcelreel.functions.text import int_from_text, is_person_id

BOUNDARIES = ["2147483647", "2147483648", "-2147483648", "-2147483649", "0", "-0", "007", " 1981", "1981 ",
              "19 80", "+5", "1e3", "1970.5", "x", "", "\t1981", "1981\n", "٣٤"]


def expected_year(text):
    if text is None:
        return None
    core = text.strip(" ")
    if not re.fullmatch(r"-?[0-9]+", core):
        return None
    value = int(core)
    return value if -(2**31) <= value < 2**31 else None


texts = st.lists(
    st.one_of(st.none(), st.sampled_from(BOUNDARIES), st.text(alphabet="0123456789 -+.ex\t", max_size=12)),
    min_size=50, max_size=200,
)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts)
def test_year_cast_follows_the_rule(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t string")
    got = [r[0] for r in df.orderBy("i").select(int_from_text("t")).collect()]
    assert got == [expected_year(v) for v in values]


def test_person_ids(spark):
    values = ["nm1", "nm123456789012", "nm1234567890123", "NM1", "nm", " nm1", "nm1 ", "nm1\n", "nm١", None, "tt1"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t string")
    got = [r[0] for r in df.orderBy("i").select(is_person_id(F.col("t"))).collect()]
    assert got == [True, True, False, False, False, False, False, False, False, False, False]
