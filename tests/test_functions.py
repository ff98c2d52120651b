"""Column functions: labels, time rendering, id extraction."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from obsrelay.functions.ids import with_server_id
from obsrelay.functions.text import title_label
from obsrelay.functions.time import render_time
from obsrelay.session import prepare


@pytest.mark.parametrize(
    "key,label",
    [("co2eq_level", "Co2Eq Level"), ("flow-rate", "Flow-Rate"), ("pH_value", "Ph Value"),
     ("water-temperature", "Water-Temperature"), ("pressure", "Pressure"), ("", ""), ("µS über", "Μs Über")],
)
def test_title_label_follows_python_title(spark, key, label):
    assert key.replace("_", " ").title() == label
    (row,) = prepare(spark).createDataFrame([(key,)], "k string").select(title_label(F.col("k"))).collect()
    assert row[0] == label


@pytest.mark.parametrize(
    "instant,tz,text",
    [
        (dt.datetime(2026, 4, 17, 10, 0), "Z", "2026-04-17T10:00:00Z"),
        (dt.datetime(2026, 4, 17, 10, 0, 0, 120000), "Z", "2026-04-17T10:00:00.120000Z"),
        (dt.datetime(2026, 4, 17, 10, 0), "+02:00", "2026-04-17T12:00:00+02:00"),
        (dt.datetime(2026, 4, 17, 10, 0), "-08:00", "2026-04-17T02:00:00-08:00"),
        (dt.datetime(2026, 4, 17, 10, 0), None, "2026-04-17T10:00:00"),
        (dt.datetime(2026, 4, 17, 23, 30, 0, 5), "+05:30", "2026-04-18T05:00:00.000005+05:30"),
    ],
)
def test_render_time(spark, instant, tz, text):
    prepare(spark)
    df = spark.createDataFrame([(instant, tz)], "ts timestamp, tz string")
    assert df.select(render_time(F.col("ts"), F.col("tz"))).first()[0] == text


@pytest.mark.parametrize(
    "body,location,expected",
    [
        ('{"@iot.id": 0, "id": 3}', None, "0"),
        ('{"@iot.id": null, "id": "a"}', None, "a"),
        ('{"@iot.id": ""}', "https://s/Things(9)", ""),
        ("[1, 2]", "https://s/Things('ab')", "ab"),
        ("<html>oops</html>", "https://s/Things(1)/", None),
        ("", "https://s/Things(17)", "17"),
        ('{"id": 12.5}', None, "12.5"),
        ('{"other": 1}', None, None),
        ("{'id': 5}", "https://s/Things(9)", "9"),
        (None, None, None),
    ],
)
def test_server_id(spark, body, location, expected):
    df = prepare(spark).createDataFrame([(body, location)], "body string, location string")
    assert with_server_id(df).first().id == expected
