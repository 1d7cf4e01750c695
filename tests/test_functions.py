"""Column functions on hand-worked inputs."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from panelkit.functions.formatting import format_fixed
from panelkit.functions.names import deprecated_key, normalise_name
from panelkit.functions.text import describe_indicator, distinct_sources, source_label, strip_detail_links
from panelkit.sources.tables import ORIGIN


def _one(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_strip_detail_links(spark):
    texts = [
        "Net [flux](#dod:flux).",
        "[A](#dod:a) and [B](#dod:b) end",
        "[A](#dod:a) per year (est.) [1]",
        "Plain [text] (kept)",
        "Line [one](#dod:x) a\nline (two) [b](#dod:y) c",
        "Ünïcode [°C](#dod:t) kept",
        None,
    ]
    out = _one(spark, [(t,) for t in texts], "t string", strip_detail_links(F.col("t")))
    assert out == [
        "Net flux.",
        "A end",
        "A 1",
        "Plain [text] (kept)",
        "Line one a\nline (two) b c",
        "Ünïcode °C kept",
        None,
    ]


def test_strip_detail_links_lazy(spark):
    out = _one(spark, [("[A](#dod:a) and [B](#dod:b) end",)], "t string",
               strip_detail_links(F.col("t"), greedy=False))
    assert out == ["A and B end"]


def test_describe_indicator(spark):
    rows = [
        ("T", "P", "S"),
        ("T", "", "S"),
        ("[T](#dod:t)", None, ""),
        ("[T](#dod:t)", None, None),
        ("T", None, "see [x](#dod:x)."),
    ]
    out = _one(spark, rows, "title string, title_public string, short string",
               describe_indicator(F.col("title_public"), F.col("title"), F.col("short")))
    assert out == ["P - S", " - S", "[T](#dod:t)", "[T](#dod:t)", "T - see x."]


def _origin(producer=None, title=None, snapshot=None, date=None, attribution=None, url=None):
    return (producer, title, snapshot, date, attribution, url)


def test_source_label(spark):
    origins = [
        _origin("Lab", "", "Snap", "2021-03-04"),
        _origin(attribution="Lab (2020)", url="https://example.org"),
        _origin("Lab", "Series", None, "2019", url=""),
        _origin("Lab", "Series", None, None),
        _origin(None, "Series", None, "2019"),
        _origin("", "Series", None, "2019", attribution=""),
    ]
    df = spark.createDataFrame([(o,) for o in origins], f"o {ORIGIN.simpleString()}")
    out = [r[0] for r in df.select(source_label(F.col("o"))).collect()]
    assert out == [
        "Lab - Snap (2021)",
        "Lab (2020) [https://example.org]",
        "Lab - Series (2019)",
        None,
        None,
        None,
    ]


def test_distinct_sources_first_seen_order(spark):
    b = _origin(attribution="b")
    a = _origin(attribution="a")
    broken = _origin("Lab")
    rows = [([b, a, b],), ([],), ([broken],), ([broken, a],)]
    df = spark.createDataFrame(rows, f"origins array<{ORIGIN.simpleString()}>")
    out = [r[0] for r in df.select(distinct_sources(F.col("origins"))).collect()]
    assert out == ["b; a", "", "", "a"]


def test_format_fixed_hand_worked(spark):
    values = [2.5, 0.0625, 1.0005, -0.0004, None, 0.0, -0.0, 1234.5675, 0.0125]
    out = _one(spark, [(v,) for v in values], "x double", format_fixed(F.col("x")))
    assert out == ["2.500", "0.062", "1.000", "-0.000", None, "0.000", "-0.000", "1234.568", "0.013"]


def test_format_fixed_matches_printf(spark):
    rng = random.Random(7)
    values = []
    for _ in range(3000):
        exp = rng.uniform(-6, 16)
        v = rng.choice([1, -1]) * 10 ** exp
        values.append(round(v, rng.choice([2, 3, 4, 6, 9])) if rng.random() < 0.5 else v)
    values += [2.0 ** 43, 2.0 ** 43 + 0.5, 9e12 + 0.0625, 98765432109876.54, 1e15 + 0.125]
    out = _one(spark, [(v,) for v in values], "x double", format_fixed(F.col("x")))
    bad = [(v, o, "%.3f" % v) for v, o in zip(values, out) if o != "%.3f" % v]
    assert not bad, bad[:10]


def test_normalise_name(spark):
    rows = [("  Tavon\t",), ("Pell Harbor ",), (" World ",), ("Saint  Arvo",)]
    out = _one(spark, rows, "n string", normalise_name(F.col("n")))
    assert out == ["Tavon", "Pell Harbor", "World", "Saint  Arvo"]
    keys = _one(spark, [(" TAVONIA\t",), ("North Tavonia",)], "n string", deprecated_key(F.col("n")))
    assert keys == ["tavonia", "north tavonia"]
