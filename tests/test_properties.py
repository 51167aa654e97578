"""Property checks of the scalar conversions against plain Python versions of their rules."""

import re
from datetime import datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelake.functions import parse_timestamp, safe_to_long

_EXACT = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}")


def _python_parse(text):
    if text is None or not _EXACT.fullmatch(text):
        return None
    try:
        return datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def _python_long(text):
    if text is None or not re.fullmatch(r"[ \t\n\r\f\v]*[+-]?[0-9]+[ \t\n\r\f\v]*", text):
        return None
    value = int(text)
    return value if -(2**63) <= value < 2**63 else None


_fields = st.tuples(
    st.integers(1000, 9999),
    st.integers(0, 13),
    st.integers(0, 32),
    st.integers(0, 25),
    st.integers(0, 61),
    st.integers(0, 61),
)
_mutations = st.sampled_from(["", "T", "frac", "lead", "trail", "short", "wide", "date"])


def _render(fields, mutation):
    y, mo, d, h, mi, s = fields
    text = f"{y:04d}-{mo:02d}-{d:02d} {h:02d}:{mi:02d}:{s:02d}"
    if mutation == "T":
        text = text.replace(" ", "T")
    elif mutation == "frac":
        text += ".250"
    elif mutation == "lead":
        text = " " + text
    elif mutation == "trail":
        text += "\n"
    elif mutation == "short":
        text = text.replace(f"-{mo:02d}-", f"-{mo}-")
    elif mutation == "wide":
        text = text.translate(str.maketrans("0123456789", "０１２３４５６７８９"))
    elif mutation == "date":
        text = text[:10]
    return text


# Made-up time strings: well-formed, impossible and malformed ones.
@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(_fields, _mutations), min_size=50, max_size=300))
def test_parse_timestamp_matches_strict_python_parse(spark, cases):
    texts = [_render(f, m) for f, m in cases] + [None]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_timestamp(F.col("s"))).collect()]
    assert got == [_python_parse(t) for t in texts]


_blank = st.sampled_from(["", " ", "\t", "  ", "\n"])
_digits = st.text(alphabet="0123456789", min_size=0, max_size=22)
_noise = st.sampled_from(["", "", "", ".5", "e3", "_000", "x", "١"])


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(_blank, st.sampled_from(["", "+", "-", "--"]), _digits, _noise, _blank), min_size=50, max_size=300))
def test_safe_to_long_matches_python_int_rules(spark, parts):
    texts = ["".join(p) for p in parts] + [None]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(safe_to_long(F.col("s"), T.StringType())).collect()]
    assert got == [_python_long(t) for t in texts]
