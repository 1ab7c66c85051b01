"""Property tests on random inputs: the column expressions agree with short
Python restatements of their rules."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from equicat.functions.ndc import is_well_formed_ndc, normalize_ndc
from equicat.functions.text import title_case, trim_ws

SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _eval(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def _normalize(ndc: str) -> str:
    s = ndc.strip()
    if "-" not in s:
        if len(s) == 12:
            s = s[1:]
        return s[:5] + "-" + s[5:9] + "-" + s[9:]
    if len(s) == 13:
        return s
    if s[5:6] != "-":
        return "0" + s
    if s[9:10] == "-":
        return s[:6] + "0" + s[6:]
    return s[:11] + "0" + s[11:]


digits = st.text("0123456789", min_size=1, max_size=5)
layouts = st.one_of(
    st.tuples(st.text("0123456789", min_size=4, max_size=4), st.text("0123456789", min_size=4, max_size=4), st.text("0123456789", min_size=2, max_size=2)).map("-".join),
    st.tuples(st.text("0123456789", min_size=5, max_size=5), st.text("0123456789", min_size=3, max_size=3), st.text("0123456789", min_size=2, max_size=2)).map("-".join),
    st.tuples(st.text("0123456789", min_size=5, max_size=5), st.text("0123456789", min_size=4, max_size=4), st.text("0123456789", min_size=1, max_size=1)).map("-".join),
    st.text("0123456789", min_size=10, max_size=12),
)


@SETTINGS
@given(st.lists(layouts, min_size=1, max_size=30))
def test_normalize_ndc_follows_the_rule_and_is_well_formed(spark, values):
    got = _eval(spark, values, normalize_ndc)
    assert got == [_normalize(v) for v in values]
    ok = _eval(spark, [g for g in got], is_well_formed_ndc)
    assert all(ok[i] == (len(values[i]) != 10) for i in range(len(values)))
    assert _eval(spark, got, normalize_ndc) == [g if ok[i] else _normalize(g) for i, g in enumerate(got)]


words = st.text("abcxyzABCXYZ019 -,'(/)", min_size=0, max_size=30)


@SETTINGS
@given(st.lists(words, min_size=1, max_size=30))
def test_title_case_matches_word_processor_title_case(spark, values):
    assert _eval(spark, values, title_case) == [v.title() for v in values]


padded = st.text(" \t abc", min_size=0, max_size=12)


@SETTINGS
@given(st.lists(padded, min_size=1, max_size=30))
def test_trim_matches_python_strip(spark, values):
    assert _eval(spark, values, trim_ws) == [v.strip() for v in values]
