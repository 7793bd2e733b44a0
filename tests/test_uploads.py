"""Extract-file parsing checked against a plain-Python reading of the same rules."""

import os
import re
from decimal import Decimal

import pytest

from martkit.operators.joins import effective_dated_join
from martkit.plans.uploads import run_upload_quarantine
from martkit.sources.schemas import UPLOAD_LINES
from martkit.sources.tables import read_table
from martkit.sources.uploads import FILE_KINDS, ITEM_FILES, REVENUE_FILES, accepted_rows, parse_lines
from tests.conftest import rows

LIMITS = {"int": (-(2**31), 2**31 - 1), "bigint": (-(2**63), 2**63 - 1)}


def plain_parse(file_name, line_no, line):
    """Return (kind, day, values, reason) for one line, or None when the line is not parsed."""
    for kind in FILE_KINDS:
        m = re.match(kind.file_pattern, file_name)
        if m:
            break
    else:
        return None
    if line_no == 1:
        return None
    day = int(m.group(1)) if kind.tags_day else None
    body = line[:-1] if line.endswith("\r") else line
    parts = body.split(",")
    if len(parts) != len(kind.fields):
        return kind.name, day, None, "field_count"
    values, bad, missing = [], False, False
    for fld, raw in zip(kind.fields, parts):
        raw = None if raw in ("", "\\N") else raw
        if raw is None:
            missing |= fld.required
            values.append(None)
            continue
        if fld.dtype == "string":
            values.append(raw)
            continue
        if not re.fullmatch(fld.pattern.removeprefix("^").removesuffix(r"\z"), raw):
            bad = True
            values.append(None)
            continue
        if fld.dtype in LIMITS:
            v = int(raw)
            lo, hi = LIMITS[fld.dtype]
            bad |= not (lo <= v <= hi)
        else:
            p, s = map(int, fld.dtype[len("decimal("):-1].split(","))
            v = Decimal(raw).quantize(Decimal(1).scaleb(-s))
            bad |= len(v.as_tuple().digits) - (-v.as_tuple().exponent) > p - s and v != 0
        values.append(v)
    if missing:
        return kind.name, day, None, "missing_required"
    if bad:
        return kind.name, day, None, "bad_value"
    return kind.name, day, values, None


@pytest.fixture()
def lines(spark, data_root):
    real = read_table(spark, os.path.join(data_root, "sf0.001"), "upload_lines")
    # Made-up lines for the test, covering every rejection path.
    odd = spark.createDataFrame(
        [
            ("revenues_x.csv", 1, "﻿region,product,year,month,revenue,quantity\r"),
            ("revenues_x.csv", 2, "1,2,2020,1,0.5,10\r"),
            ("revenues_x.csv", 3, "1,2,2020,1,0.1234567,10\r"),
            ("revenues_x.csv", 4, "\r"),
            ("revenues_x.csv", 5, "1,\\N,2020,,-3.25,-5"),
            ("revenues_x.csv", 6, "1,2,2020,1,\"7\",10\r"),
            ("revenues_x.csv", 7, "99999999999,2,2020,1,1,1\r\r"),
            ("revenues_x.csv", 8, "1,2,2020,1,1,12345678901\r"),
            ("hd12_a.csv", 2, "\\N,2024-01-01,1,5,1,2024-01-01,2024-01-01"),
            ("hd12_a.csv", 3, "7, 2024-01-01 ,1,5,1,,"),
            ("hd12_a.csv", 4, "8,x,1,5,1,a,b,c"),
            ("id3_b.csv", 2, "7,\\N,1,1,1,a,b"),
            ("id3_b.csv", 3, "7,1,abc,1,1,a,b"),
            ("productmaster_z.csv", 2, "5,  Name ,12345678901.5,2020.01,2020.12\r"),
            ("productmaster_z.csv", 3, "5,,1.25,,\r"),
            ("other.csv", 2, "a,b"),
        ],
        "file_name string, line_no int, line string",
    )
    return real.unionByName(odd)


def test_parse_matches_plain_reading(lines):
    source = [(r.file_name, r.line_no, r.line) for r in lines.collect()]
    expected_ok, expected_bad = {}, {}
    for f, n, line in source:
        res = plain_parse(f, n, line)
        if res is None:
            continue
        kind, day, values, reason = res
        if reason:
            expected_bad[(f, n)] = reason
        else:
            expected_ok[(f, n)] = (day, values)
    got_ok = {}
    for kind in FILE_KINDS:
        for r in accepted_rows(lines, kind).collect():
            d = r.asDict()
            day = d.get("snapshot_day")
            got_ok[(r.file_name, r.line_no)] = (day, [d[fl.name] for fl in kind.fields])
    got_bad = {(r.file_name, r.line_no): r.reason for kind in FILE_KINDS for r in parse_lines(lines, kind).where("reason is not null").collect()}
    assert got_bad == expected_bad
    assert got_ok == expected_ok
    assert len(got_bad) >= 10 and len(got_ok) > 200


def test_line_breaks_and_large_years_reach_their_places(spark):
    # Made-up corrupted lines: a doubled carriage return, a break inside a field and a year far off.
    lines = ["region_code,product_code,year,month,revenue_m,quantity", "1,2,2021,3,5,5\r\r", "1,2,2021\n,3,5,5", "1,2,99999999,3,5,5\r"]
    df = spark.createDataFrame([("revenues_1.csv", i, t) for i, t in enumerate(lines, 1)], "file_name string, line_no int, line string")
    facts = accepted_rows(df, REVENUE_FILES)
    assert [r.year for r in facts.collect()] == [99999999]
    prices = spark.createDataFrame([(2, "p", 1, "2021.01", "2021.12")], "product_code int, product_name string, unit_price int, valid_from string, valid_to string")
    assert effective_dated_join(facts, prices).count() == 1


def test_quarantine_and_accepted_rows_cover_every_line(spark, scratch_dir):
    # Lines made up for the test, one of them NULL.
    lines = [("revenues_1.csv", 1, "header"), ("revenues_1.csv", 2, "1,2,2020,1,1.5,3\r"), ("revenues_1.csv", 3, None), ("revenues_1.csv", 4, ""),
             ("id2_a.csv", 1, "header"), ("id2_a.csv", 2, "7,,3,1,1,a,b"), ("id2_a.csv", 3, "7,1,3,1,1,a,b"), ("other.csv", 2, "x")]
    spark.createDataFrame(lines, UPLOAD_LINES).write.parquet(f"{scratch_dir}/in/upload_lines.parquet")
    found = run_upload_quarantine(spark, f"{scratch_dir}/in", f"{scratch_dir}/out")
    assert rows(found) == [("id2_a.csv", 2, "7,,3,1,1,a,b", "missing_required"), ("revenues_1.csv", 3, None, "field_count"), ("revenues_1.csv", 4, "", "field_count")]
    accepted = [spark.read.parquet(f"{scratch_dir}/out/{kind.name}").where("accepted = 'true'").select("file_name", "line_no") for kind in (REVENUE_FILES, ITEM_FILES)]
    assert [rows(a) for a in accepted] == [[("revenues_1.csv", 2)], [("id2_a.csv", 3)]]
