"""Partner CSV lines, online JSON bodies and text normalisation, checked
against plain-Python implementations written from the same definitions."""

from __future__ import annotations

import json
import math
import re
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from ledgercheck.functions import parse, text
from ledgercheck.operators.fields import FIELDS
from ledgercheck.sources import json_messages

from .conftest import data

SETS = ("odd", "sf0.001")


def split_line(line: str):
    """Fields of one CSV line, or None when its quoting is broken."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while True:
                k = line.find('"', j)
                if k < 0:
                    return None
                if k + 1 < n and line[k + 1] == '"':
                    buf.append(line[j:k] + '"')
                    j = k + 2
                    continue
                buf.append(line[j:k])
                i = k + 1
                break
            fields.append("".join(buf))
            if i == n:
                return fields
            if line[i] != ",":
                return None
            i += 1
        else:
            k = line.find(",", i)
            if k < 0:
                fields.append(line[i:])
                return fields
            fields.append(line[i:k])
            i = k + 1


def expected_csv(rows):
    by_file = {}
    for r in rows:
        by_file.setdefault(r.file_name, []).append(r)
    out = {}
    for name, lines in by_file.items():
        header_line = next((r.line for r in lines if r.line_no == 1), None)
        header = None
        if header_line is not None:
            h = header_line[:-1] if header_line.endswith("\r") else header_line
            h = h[1:] if h.startswith("\ufeff") else h
            header = [x.strip() for x in (split_line(h) or [])]
        for r in lines:
            if r.line_no == 1:
                continue
            t = r.line[:-1] if r.line.endswith("\r") else r.line
            if t == "":
                continue
            fields = split_line(t)
            corrupt = header is None or fields is None or len(fields) != len(header)
            values = {}
            for f in FIELDS:
                v = None
                if not corrupt and f in header:
                    v = fields[header.index(f)] or None
                values[f] = v
            out[(name, r.line_no)] = (corrupt, tuple(values[f] for f in FIELDS))
    return out


def _as_text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    return v


def decode(body: str):
    try:
        doc = json.loads(body.strip())
    except ValueError:
        return True, None
    if not isinstance(doc, dict):
        return True, None
    return False, {f: doc.get(f) for f in FIELDS}


def _same_value(got, want) -> bool:
    if want is None:
        return got is None
    if isinstance(want, bool):
        return got == ("true" if want else "false")
    if isinstance(want, str):
        return got == want
    if isinstance(want, (int, float)):
        g = float(got)
        return (math.isnan(g) and math.isnan(want)) or g == want
    return json.loads(got) == want


@pytest.mark.parametrize("data_set", SETS)
def test_ingest_json_matches_python_json(spark, data_set):
    messages = spark.read.parquet(f"{data(data_set)}/json_messages.parquet")
    bodies = {r.msg_id: r.body for r in messages.collect()}
    for r in json_messages.ingest_json(messages).collect():
        corrupt, fields = decode(bodies[r.msg_id])
        assert r.corrupt is corrupt, bodies[r.msg_id]
        if not corrupt:
            for f in FIELDS:
                assert _same_value(r[f], fields[f]), (f, r[f], fields[f])


def test_dead_letter_reasons(spark):
    # Made-up message bodies, deliberately broken for the test.
    bodies = ["", "   ", "[1, 2]", '"text"', "5", "null", '{"a": 1', '{"a": 1} trailing', "{}", ' {"a": NaN} ']
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "msg_id bigint, body string").withColumn(
        "received_at", F.current_timestamp())
    got = {r.msg_id: r.reason for r in json_messages.corrupt_messages(df).collect()}
    assert got == {0: "empty", 1: "empty", 2: "not_object", 3: "not_object", 4: "not_object", 5: "not_object",
                   6: "not_json", 7: "not_json"}


def py_double(t):
    if t is None or not t.isascii():
        return None
    try:
        v = float(t)
    except ValueError:
        return None
    return None if math.isnan(v) else v


def py_long(t):
    v = py_double(t)
    if v is None or math.isinf(v) or not v.is_integer():
        return None
    return int(v)


_SHAPES = (re.compile(r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?"),
           re.compile(r"\d{8}T\d{6}Z?"))


def py_timestamp(t):
    if t is None or not any(s.fullmatch(t) for s in _SHAPES):
        return None
    s = t.replace("Z", "+00:00")
    m = re.search(r"\.(\d+)", s)
    if m and len(m.group(1)) > 6:
        s = s.replace(m.group(0), "." + m.group(1)[:6])
    try:
        v = datetime.fromisoformat(s)
    except ValueError:
        return None
    return (v if v.tzinfo else v.replace(tzinfo=timezone.utc)).astimezone(timezone.utc)


def py_bool(t):
    if t is None:
        return None
    return {"true": True, "1": True, "false": False, "0": False}.get(t.lower())


PY_TYPED = {"double": py_double, "bigint": py_long, "timestamp": py_timestamp, "boolean": py_bool}


def test_parsers_on_odd_text(spark):
    # Made-up value texts in the shapes partner files send.
    samples = ["1,234.50", "1_234.50", "1__2", " 12.00 ", "1.234e+03", "NaN", "inf", "-Infinity", "true", "0x1p3",
               "N/A", "22.0", "22.5", "-3", "twenty", ".5", "5.", "1e999", "2026-02-02T10:00Z", "20260202T100000Z",
               "2026-02-02 10:00:00.1234567", "2026-02-30T10:00:00", "31/01/2026 10:00", "2026-W06-1",
               "2026-02-02T10:00:00+05:30", "2026-02-02", "\u00a0USD\u00a0", "True", "0", "\u3000x\t"]
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    t = text.clean_text(F.col("s"))
    rows = df.select(
        "s", t.alias("t"), parse.parse_double(t).alias("d"), parse.parse_long(t).alias("l"),
        parse.parse_timestamp(t).alias("ts"), parse.parse_boolean(t).alias("b"),
    ).collect()
    for r in rows:
        stripped = r.s.strip() or None
        assert r.t == stripped
        assert r.d == py_double(stripped) or (r.d is None and py_double(stripped) is None), r.s
        assert r.l == py_long(stripped), r.s
        want_ts = py_timestamp(stripped)
        got_ts = r.ts.replace(tzinfo=timezone.utc) if r.ts is not None else None
        assert got_ts == want_ts, (r.s, got_ts, want_ts)
        assert r.b == py_bool(stripped), r.s
