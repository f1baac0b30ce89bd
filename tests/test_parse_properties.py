"""The payload parsers agree with plain-Python statements of their rules on random text."""

import datetime as dt
import re
from decimal import ROUND_DOWN, Decimal, localcontext

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventloom.functions import java_trim, parse_decimal, parse_long, written_date

PIECES = st.sampled_from(["", " ", "\t", "\n", "+", "-", ".", "0", "7", "42", "9223372036854775807",
                          "9223372036854775808", "1e3", "x", "2024-03-09", "T", ":", " "])
TEXTS = st.lists(PIECES, max_size=6).map("".join)
WS = " \t\n\r\f\x0b"


def long_rule(s):
    t = s.strip(WS)
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    v = int(t)
    return v if -(2 ** 63) <= v < 2 ** 63 else None


def decimal_rule(s):
    t = s.strip(WS)
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", t):
        return None
    with localcontext() as ctx:
        ctx.prec = 200
        value = Decimal(t).quantize(Decimal("1e-18"), rounding=ROUND_DOWN)
    return value if abs(value) < Decimal(10) ** 20 else None


def date_rule(s):
    m = re.match(r"([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]|$)", s)
    if not m:
        return None
    try:
        return dt.date.fromisoformat(m.group(1))
    except ValueError:
        return None


def java_trim_rule(s):
    a, b = 0, len(s)
    while a < b and ord(s[a]) <= 0x20:
        a += 1
    while b > a and ord(s[b - 1]) <= 0x20:
        b -= 1
    return s[a:b]


@settings(max_examples=25, deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=40))
def test_parsers_follow_their_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    rows = df.select("s", parse_long(F.col("s")).alias("l"), parse_decimal(F.col("s")).alias("d"),
                     written_date(F.col("s")).alias("w"), java_trim(F.col("s")).alias("t")).collect()
    for r in rows:
        assert r.l == long_rule(r.s), r.s
        want = decimal_rule(r.s)
        assert (r.d is None and want is None) or (r.d is not None and want is not None
                                                  and Decimal(r.d) == want), r.s
        assert r.w == date_rule(r.s), r.s
        assert r.t == java_trim_rule(r.s), r.s
