"""Extract audits checked against direct Python computations over the sf0.001 extracts."""

import os
from collections import defaultdict

import pytest

from martkit.plans import audits
from martkit.sources.schemas import HEADER_COLUMNS, ITEM_COLUMNS
from martkit.sources.tables import read_table


def _key(v):
    return tuple((x is not None, x) for x in v)


@pytest.fixture(scope="module")
def extracts(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    h, i = read_table(spark, d, "header_snapshots"), read_table(spark, d, "item_snapshots")
    hrows = [tuple(r) for r in h.collect()]
    irows = [tuple(r) for r in i.collect()]
    return h, i, hrows, irows


def _by_key_day(rows, nkey):
    out = defaultdict(list)
    for r in rows:
        out[(r[1:1 + nkey], r[0])].append(r[1:])
    return out


def test_header_change_capture(extracts):
    h, _, hrows, _ = extracts
    sets = _by_key_day(hrows, 1)
    days = sorted({r[0] for r in hrows})
    want = {}
    orders = {k for k, _ in sets}
    for o in orders:
        for d in days:
            cur, prev = sets.get((o, d)), sets.get((o, d - 1))
            if cur and (d == days[0] or not prev):
                kind, src = "insert", cur
            elif cur and prev and set(cur) != set(prev):
                kind, src = "update", cur
            elif prev and not cur and d != days[0]:
                kind, src = "delete", prev
            else:
                continue
            top = max(src, key=lambda r: _key((r[6], r[1], r[2], r[3], r[4], r[5])))
            want[(d, o[0])] = (kind, top[4], top[6])
    got = {(r.snapshot_day, r.order_no): (r.change_type, r.shipping_type, r.updated_on)
           for r in audits.header_change_capture(h).collect()}
    assert got == want


def test_header_history(extracts):
    h, _, hrows, _ = extracts
    sets = _by_key_day(hrows, 1)
    last_day = max(r[0] for r in hrows)
    per_order = defaultdict(dict)
    for (o, d), rs in sets.items():
        per_order[o[0]][d] = max(rs, key=lambda r: _key((r[6], r[1], r[2], r[3], r[4], r[5])))
    want = set()
    for o, by_day in per_order.items():
        version, start, prev_day, prev_row = 0, None, None, None
        for d in sorted(by_day):
            row = by_day[d]
            if prev_day is None or prev_day != d - 1 or row != prev_row:
                if prev_day is not None:
                    want.add((o, version, start, prev_day, prev_day == last_day) + prev_row[1:])
                version, start = version + 1, d
            prev_day, prev_row = d, row
        want.add((o, version, start, prev_day, prev_day == last_day) + prev_row[1:])
    got = {tuple(r) for r in audits.header_history(h).collect()}
    assert got == want


def test_deleted_orders_and_swaps(extracts):
    h, i, hrows, irows = extracts
    days = sorted({r[0] for r in hrows})
    present = defaultdict(set)
    stamps = defaultdict(list)
    for r in hrows:
        present[r[0]].add(r[1])
        stamps[(r[1], r[0])].append(r[7])
    want = set()
    for d in days[1:]:
        for o in present[d - 1] - present[d]:
            st = [s for s in stamps[(o, d - 1)] if s is not None]
            want.add((o, d - 1, max(st) if st else None, any(o in present[e] for e in days if e > d)))
    assert {tuple(r) for r in audits.deleted_orders(h).collect()} == want

    prods = defaultdict(set)
    for r in irows:
        prods[(r[1], r[2], r[0])].add(r[3])
    want = set()
    for (o, it, d), ps in prods.items():
        prev = prods.get((o, it, d - 1))
        if prev and len(ps) == 1 and len(prev) == 1 and ps != prev:
            want.add((d, o, it, next(iter(prev)), next(iter(ps))))
    assert {tuple(r) for r in audits.product_swaps(i).collect()} == want


def test_late_stamps_and_counts(extracts):
    h, i, hrows, irows = extracts
    for name, rows, nkey, cols in (("header_snapshots", hrows, 1, HEADER_COLUMNS),
                                   ("item_snapshots", irows, 2, ITEM_COLUMNS)):
        days = sorted({r[0] for r in rows})
        marks = {}
        for r in rows:
            if r[-1] is not None:
                marks[r[0]] = max(marks.get(r[0], r[-1]), r[-1])
        by_day = defaultdict(set)
        keys_by_day = defaultdict(set)
        for r in rows:
            by_day[r[0]].add(r[1:])
            keys_by_day[r[0]].add(r[1:1 + nkey])
        want = {}
        for r in rows:
            d, mark = r[0], marks.get(r[0] - 1)
            if d == days[0] or mark is None or (r[-1] is not None and r[-1] > mark):
                continue
            if r[1:] in by_day[d - 1]:
                continue
            k = "|".join(str(x) for x in r[1:1 + nkey])
            kind = "changed" if r[1:1 + nkey] in keys_by_day[d - 1] else "new"
            old = want.get((d, k))
            stamp = r[-1] if old is None else max([s for s in (old[1], r[-1]) if s is not None], default=None)
            want[(d, k)] = (kind, stamp, mark)
        got = {(r.snapshot_day, r.key_value): (r.kind, r.updated_on, r.previous_mark)
               for r in audits.late_stamp_audit(h, i).collect() if r.table_name == name}
        assert got == want
        counts = {r.snapshot_day: (r.rows, r.distinct_keys, r.duplicate_rows)
                  for r in audits.snapshot_row_counts(h, i).collect() if r.table_name == name}
        assert counts == {d: (sum(1 for r in rows if r[0] == d), len(keys_by_day[d]),
                              sum(1 for r in rows if r[0] == d) - len(by_day[d])) for d in days}


def _products(rows):
    return {r[2] for r in rows if r[2] is not None}


def test_item_change_capture_and_history(extracts):
    _, i, _, irows = extracts
    sets = _by_key_day(irows, 2)
    days = sorted({r[0] for r in irows})
    want = {}
    for key in {k for k, _ in sets}:
        for d in days:
            cur, prev = sets.get((key, d)), sets.get((key, d - 1))
            if cur and (d == days[0] or not prev):
                want[(d,) + key] = ("insert", False)
            elif cur and prev and set(cur) != set(prev):
                want[(d,) + key] = ("update", _products(cur) != _products(prev))
            elif prev and not cur and d != days[0]:
                want[(d,) + key] = ("delete", False)
    got = {(r.snapshot_day, r.order_no, r.item_no): (r.change_type, r.product_changed)
           for r in audits.item_change_capture(i).collect()}
    assert got == want

    last_day = max(days)
    per_key = defaultdict(dict)
    for (key, d), rs in sets.items():
        best = max(rs, key=lambda r: _key((r[6], r[2], r[3], r[4], r[5])))
        per_key[key][d] = best[2:]
    hist = set()
    for key, by_day in per_key.items():
        version, start, prev_day, prev_row = 0, None, None, None
        for d in sorted(by_day):
            if prev_day is None or prev_day != d - 1 or by_day[d] != prev_row:
                if prev_day is not None:
                    hist.add(key + (version, start, prev_day, prev_day == last_day) + prev_row)
                version, start = version + 1, d
            prev_day, prev_row = d, by_day[d]
        hist.add(key + (version, start, prev_day, prev_day == last_day) + prev_row)
    assert {tuple(r) for r in audits.item_history(i).collect()} == hist


def test_order_stamp_skew(spark):
    # Made-up extracts: order 1 items ahead, order 2 header ahead, order 3 in step, order 4 header only.
    headers = spark.createDataFrame(
        [(1, 1, "a", 1, 1, 1, "c", "2021-03-01"), (1, 2, "a", 1, 1, 1, "c", "2021-03-03"),
         (1, 3, "a", 1, 1, 1, "c", "2021-03-02"), (1, 4, "a", 1, 1, 1, "c", "2021-03-02")],
        "snapshot_day int, order_no bigint, order_date string, order_type int, customer_id bigint, "
        "shipping_type int, created_on string, updated_on string")
    items = spark.createDataFrame(
        [(1, 1, 1, 5, 1, 1, "c", "2021-03-02"), (1, 1, 2, 5, 1, 1, "c", "2021-03-01"),
         (1, 2, 1, 5, 1, 1, "c", "2021-03-01"), (1, 3, 1, 5, 1, 1, "c", "2021-03-02")],
        "snapshot_day int, order_no bigint, item_no int, product_id int, quantity int, price int, "
        "created_on string, updated_on string")
    got = sorted(tuple(r) for r in audits.order_stamp_skew(headers, items).collect())
    assert got == [(1, 1, "2021-03-01", "2021-03-02", "2021-03-01", "items_ahead"),
                   (1, 2, "2021-03-03", "2021-03-01", "2021-03-01", "header_ahead")]
