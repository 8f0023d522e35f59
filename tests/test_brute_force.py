"""Spark decoding and parsing against plain-Python versions of the same rules."""

import datetime as dt
import json
import math
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from parcelcast.catalog import JOBS
from parcelcast.functions.timeparse import parse_event_time

ISO = re.compile(r"(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?(Z|[+-]\d{2}:\d{2})?)?", re.ASCII)


def python_event_time(text):
    """The accepted ISO-8601 forms, read in plain Python."""
    if text is None:
        return None
    m = ISO.fullmatch(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    try:
        t = dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0), int((frac or "0").ljust(6, "0")))
    except ValueError:
        return None
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        hh, mm = int(zone[1:3]), int(zone[4:6])
        if hh > 18 or mm > 59:
            return None
        t -= sign * dt.timedelta(hours=hh, minutes=mm)
    return t


def python_line(line):
    """(is_valid, fields) with Python's json module: one JSON object, NaN tokens allowed."""
    text = line.strip(" \t\n\r\f\v")
    if not text:
        return False, None
    try:
        value = json.loads(text)
    except ValueError:
        return False, None
    if not isinstance(value, dict):
        return False, None
    fields = {}
    for name in ("order_id", "warehouse", "customer_zip", "carrier", "event_time"):
        v = value.get(name)
        if v is None or isinstance(v, (dict, list)):
            fields[name] = None if v is None else "nested"
        elif isinstance(v, bool):
            fields[name] = "true" if v else "false"
        else:
            fields[name] = str(v)
    w = value.get("weight_kg")
    fields["weight_kg"] = float(w) if isinstance(w, (int, float)) and not isinstance(w, bool) else None
    return True, fields


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_line_decoding_matches_python_json(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    lines = {r.line_id: r.line for r in spark.read.parquet(f"{data_dir}/event_lines.parquet").collect()}
    parsed = {r.line_id: r for r in JOBS["parse_event_lines"](spark, data_dir).collect()}
    assert set(parsed) == set(lines)
    for line_id, line in lines.items():
        ok, fields = python_line(line)
        r = parsed[line_id]
        assert r.is_valid == ok, line
        if not ok:
            continue
        for name in ("order_id", "warehouse", "carrier", "event_time"):
            if fields[name] != "nested":
                assert r[name] == fields[name], (name, line)
        w = fields["weight_kg"]
        assert (r.weight_kg is None and w is None) or (math.isnan(w) and math.isnan(r.weight_kg)) or r.weight_kg == w, line
        z = fields["customer_zip"]
        if z is not None and z != "nested" and re.fullmatch(r"-?\d+", z):
            assert r.customer_zip == z, line


def test_event_time_matches_python_on_generated_text(spark):
    rng = random.Random(11)
    # Candidate texts made up for the test: valid forms, impossible dates,
    # odd widths, offsets and junk.
    parts = []
    for _ in range(3000):
        y = rng.choice(["2025", "2024", "1970", "202"])
        mo = rng.choice(["01", "02", "11", "12", "13", "00", "1"])
        d = rng.choice(["01", "28", "29", "30", "31", "32", "9"])
        text = f"{y}-{mo}-{d}"
        if rng.random() < 0.8:
            text += rng.choice(["T", " ", "t", "_"]) + rng.choice(["00", "09", "23", "24", "7"]) + ":" + rng.choice(["00", "59", "60"])
            if rng.random() < 0.7:
                text += ":" + rng.choice(["00", "30", "59", "60"])
                if rng.random() < 0.5:
                    text += "." + "".join(rng.choice("0123456789") for _ in range(rng.randint(0, 8)))
            if rng.random() < 0.5:
                text += rng.choice(["Z", "+01:00", "-05:00", "+14:00", "+00:00", "-0500", "+1:00", "z"])
        if rng.random() < 0.05:
            text = " " + text
        parts.append(text)
    df = spark.createDataFrame([(t,) for t in parts], "t string")
    got = [r[0] for r in df.select(parse_event_time(F.col("t"))).collect()]
    for text, value in zip(parts, got):
        assert value == python_event_time(text), text


def _kind(v):
    if isinstance(v, bool):
        return "boolean"
    if v is None:
        return "null"
    if isinstance(v, (int, float)):
        return "number"
    if isinstance(v, str):
        return "string"
    return "array" if isinstance(v, list) else "object"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_line_quality_and_field_inventory_match_python(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    rows = spark.read.parquet(f"{data_dir}/event_lines.parquet").collect()
    six = {"order_id", "warehouse", "customer_zip", "weight_kg", "carrier", "event_time"}
    per_file, inventory, seen = {}, {}, set()
    for r in sorted(rows, key=lambda r: (r.landed_at, r.line_id)):
        f = per_file.setdefault(r.file_name, [0] * 7)
        f[0] += 1
        ok, _ = python_line(r.line)
        if not r.line.strip(" \t\n\r\f\v"):
            f[1] += 1
        elif not ok:
            f[2] += 1
        else:
            f[3] += 1
            obj = json.loads(r.line.strip(" \t\n\r\f\v"))
            f[4] += not six <= set(obj)
            f[5] += bool(set(obj) - six)
            f[6] += r.line in seen
            seen.add(r.line)
            for k, v in obj.items():
                inventory[(k, _kind(v))] = inventory.get((k, _kind(v)), 0) + 1
    got = {r.file_name: [r.n_lines, r.n_blank, r.n_invalid, r.n_valid, r.n_missing_field, r.n_extra_field, r.n_repeated]
           for r in JOBS["event_line_quality_by_file"](spark, data_dir).collect()}
    assert got == per_file
    inv = {(r.field, r.kind): r.n_lines for r in JOBS["json_field_inventory"](spark, data_dir).collect()}
    assert inv == inventory


def test_label_matches_python_on_raw_rows(spark, sf_small):
    import hashlib

    raw = spark.read.parquet(f"{sf_small}/shipment_events.parquet").collect()
    labeled = JOBS["build_labeled_dataset"](spark, sf_small).select("event_id", "delivery_days").collect()
    got = {}
    for r in labeled:
        got.setdefault(r.event_id, set()).add(r.delivery_days)

    def expected(r):
        zip_text = r.customer_zip if r.customer_zip is not None else "00000"
        s = zip_text.strip(" \t\n\r\f\v")
        if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", s, re.ASCII):
            return None
        d = abs(int(s.split(".")[0]) - 95000)
        if d >= 2**31:
            return None
        w = r.weight_kg
        if w is not None and w == w and w < 2:
            we = 0.5
        elif w is not None and w == w and w < 5:
            we = 1.0
        elif w is not None and w == w and w < 8:
            we = 1.5
        else:
            we = 2.0
        carrier = r.carrier if r.carrier is not None else "UNKNOWN"
        ce = {"FEDEX": 1.0, "UPS": 1.2, "DHL": 1.4}.get(carrier, 1.3)
        ts = python_event_time(r.event_time)
        dow = None if ts is None else (ts.isoweekday() % 7) + 1  # Sunday 1 .. Saturday 7
        de = 0.8 if dow in (5, 6) else 0.4
        digest = hashlib.md5(f"noise:42:{r.event_id}".encode()).hexdigest()
        noise = int(digest[:8], 16) / 4294967296 * 0.7
        return 1.5 + we + ce + d * 1.3 + de + noise

    for r in raw:
        (value,) = got[r.event_id]
        exp = expected(r)
        assert (value is None and exp is None) or math.isclose(value, exp, rel_tol=1e-12, abs_tol=1e-12), r
