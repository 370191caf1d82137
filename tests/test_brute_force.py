"""Timestamp parsing and JSON field typing against plain-Python versions of the same rules,
on randomly generated inputs (made up for the test)."""

import datetime as dt
import json
import random
import re

from pyspark.sql import functions as F

from repolake.functions.columns import utc_timestamp

ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,9}))?)?"
                 r"(Z|[+-]\d{2}(?::?\d{2})?)?)?$")


def expected_micros(text):
    if text is None:
        return None
    m = ISO.match(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    try:
        base = dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0),
                           int((frac or "0").ljust(6, "0")[:6]), tzinfo=dt.timezone.utc)
    except ValueError:
        return None
    offset = dt.timedelta(0)
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        digits = zone[1:].replace(":", "")
        hours, minutes = int(digits[:2]), int(digits[2:] or 0)
        if hours > 18 or minutes > 59:
            return None
        offset = sign * dt.timedelta(hours=hours, minutes=minutes)
    value = base - offset
    return int((value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) / dt.timedelta(microseconds=1))


def random_timestamp_text(rnd):
    date = f"{rnd.randint(1990, 2030):04d}-{rnd.randint(0, 13):02d}-{rnd.randint(0, 32):02d}"
    if rnd.random() < 0.2:
        return rnd.choice(["", "unknown", "2020", "2020-01", date + "T", " " + date, date + "Z",
                           "2020/01/02", "20200102T000000Z", None])
    if rnd.random() < 0.25:
        return date
    sep = rnd.choice(["T", "T", " "])
    time = f"{rnd.randint(0, 24):02d}:{rnd.randint(0, 60):02d}"
    if rnd.random() < 0.8:
        time += f":{rnd.randint(0, 59):02d}"
        if rnd.random() < 0.2:
            time += "." + "".join(rnd.choice("0123456789") for _ in range(rnd.randint(1, 6)))
    zone = rnd.choice(["Z", "Z", "", "-03:00", "+05:30", "+0100", "-11", "+14:00"])
    return date + sep + time + zone


def test_timestamp_parsing_matches_python(spark):
    rnd = random.Random(21)
    texts = [random_timestamp_text(rnd) for _ in range(600)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, s string")
    got = {r.i: r.m for r in df.select("i", F.unix_micros(utc_timestamp("s")).alias("m")).collect()}
    mismatches = [(texts[i], got[i], expected_micros(texts[i]))
                  for i in range(len(texts)) if got[i] != expected_micros(texts[i])]
    assert not mismatches, mismatches[:10]


def python_field(record, name, kind):
    if not isinstance(record, dict) or name not in record:
        return None
    v = record[name]
    if kind == "integer":
        if isinstance(v, bool):
            return None
        if isinstance(v, int):
            return v if -2**63 <= v < 2**63 else None
        if isinstance(v, str) and re.fullmatch(r"[0-9]+", v):
            n = int(v)
            return n if n < 2**63 else None
        return None
    if kind == "boolean":
        return v if isinstance(v, bool) else None
    return v if isinstance(v, str) else None


def random_value(rnd):
    return rnd.choice([None, True, False, 0, 7, -3, 2**40, 2**70, 1.5, "12", "-4", "x", "", "ü 😀",
                       "007", [1], {"a": 1}])
