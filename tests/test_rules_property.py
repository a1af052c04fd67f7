"""The typing rules against a plain-Python statement of the same rules, on generated text."""

import re
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from mercado.functions import rules as R

ALPHABET = st.sampled_from(list("0123456789+-.eE ,\t") + [" ", "a"])
TEXTS = st.lists(st.one_of(st.none(), st.text(ALPHABET, max_size=8)), min_size=1, max_size=60)


def _int_rule(v):
    if v is None:
        return None
    t = v.strip(" ")
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    n = int(t)
    return n if -(2**31) <= n < 2**31 else None


def _num_rule(v):
    if v is None:
        return None
    t = v.strip(" ")
    if not re.fullmatch(r"[0-9]+(\.[0-9]+)?", t):
        return None
    d = Decimal(t)
    return d if d < Decimal(10) ** 20 else None


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(TEXTS)
def test_int_and_num_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(R.int_rule("v").alias("i"), R.num_rule("v").alias("n")).collect()
    for v, r in zip(values, rows):
        assert r.i == _int_rule(v), v
        want = _num_rule(v)
        assert (r.n is None and want is None) or (r.n is not None and want is not None and Decimal(r.n) == want), v


FIELDS = st.text(st.sampled_from(list('ab ,;"\n\r\té')), max_size=6)
