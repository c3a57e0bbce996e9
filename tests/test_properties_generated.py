"""Generated inputs: Spark expressions agree with plain statements of the same rules."""

from __future__ import annotations

import hashlib
import random
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from farebox.functions.casts import int_code
from farebox.functions.hashing import row_fingerprint_hex
from farebox.functions.text import snake_case, snake_case_col
from farebox.operators.relational import dedupe_by_key

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

identifiers = st.lists(
    st.text(alphabet="abcXYZ_019", min_size=1, max_size=12), min_size=1, max_size=25
)
codes = st.lists(
    st.one_of(
        st.none(),
        st.from_regex(r"\A[ \t]{0,2}-?[0-9]{1,20}[ \t]{0,2}\Z", fullmatch=True),
        st.text(alphabet=" -.0123456789NA/x", max_size=8),
    ),
    min_size=1, max_size=40,
)


def expected_int(text):
    """The code rule: trimmed text of an optional minus and digits, within bigint range."""
    if text is None:
        return None
    m = re.fullmatch(r"\s*(-?[0-9]+)\s*", text)
    if not m:
        return None
    v = int(m.group(1))
    return v if -(2**63) <= v < 2**63 else None


@SETTINGS
@given(names=identifiers)
def test_snake_case_column_matches_python(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r[0] for r in df.select(snake_case_col("n")).collect()]
    assert got == [snake_case(n) for n in names]


@SETTINGS
@given(values=codes)
def test_int_code_matches_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(int_code("v")).collect()]
    assert got == [expected_int(v) for v in values]


@SETTINGS
@given(rows=st.lists(st.tuples(st.one_of(st.none(), st.text(alphabet="12 ", max_size=3)),
                               st.one_of(st.none(), st.text(alphabet="ab", max_size=2))), min_size=1, max_size=20))
def test_fingerprint_is_md5_of_null_safe_concatenation(spark, rows):
    df = spark.createDataFrame(rows, "a string, b string")
    got = [r[0] for r in df.select(row_fingerprint_hex(["a", "b"])).collect()]
    assert got == [hashlib.md5(((a or "") + (b or "")).encode()).hexdigest() for a, b in rows]


@SETTINGS
@given(rows=st.lists(st.tuples(st.integers(0, 3), st.one_of(st.none(), st.integers(-5, 5)), st.one_of(st.none(), st.sampled_from(["a", "b", "B"]))),
                     min_size=1, max_size=30),
       seed=st.integers(0, 1000))
def test_dedupe_winner_does_not_depend_on_row_order(spark, rows, seed):
    shuffled = rows[:]
    random.Random(seed).shuffle(shuffled)
    a = spark.createDataFrame(rows, "k int, x int, s string").repartition(3)
    b = spark.createDataFrame(shuffled, "k int, x int, s string").repartition(2)
    got_a = sorted(tuple(r) for r in dedupe_by_key(a, ["k"]).collect())
    got_b = sorted(tuple(r) for r in dedupe_by_key(b, ["k"]).collect())
    expected = {}
    for k, x, s in rows:
        key = ((x is not None, x if x is not None else 0), (s is not None, s or ""))
        if k not in expected or key < expected[k][0]:
            expected[k] = (key, (k, x, s))
    assert got_a == got_b == sorted(v[1] for v in expected.values())
