"""Snapshot change detection, its description, history and the apply round trip."""

import datetime as dt

from pyspark.sql import functions as F

from tidemark.operators.cdc import (
    change_details,
    changed_columns,
    diff_snapshot_series,
    diff_snapshots,
)
from tidemark.plans import catalogue
from tidemark.sources.tables import SCHEMAS

D1, D2, D3 = dt.date(2026, 2, 22), dt.date(2026, 2, 23), dt.date(2026, 2, 24)


def snap(day, pid, name="Mug", cat="Kitchen", price=100, stock=5, status="active", upd=None):
    return (day, pid, name, cat, price, stock, status, upd or day)


def table(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["product_snapshots"])


def report(df):
    return df.select("product_id", "change_type",
                     changed_columns(catalogue.COMPARED).alias("changed_columns"),
                     change_details(catalogue.COMPARED, catalogue.TYPES).alias("details"))


def test_classification_with_nulls_duplicates_and_formatting(spark):
    prev = table(spark, [snap(D1, "A", price=None), snap(D1, "B", price=12345678),
                         snap(D1, "C"), snap(D1, "D"), snap(D1, "D", stock=6)])
    curr = table(spark, [snap(D2, "A", price=None, upd=D1), snap(D2, "B", price=12345679, upd=D1),
                         snap(D2, "D", upd=D1), snap(D2, "E")])
    got = sorted(tuple(r) for r in report(
        diff_snapshots(prev, curr, ["product_id"], catalogue.COMPARED)).collect())
    assert got == [
        ("A", "UNCHANGED", "-", "-"),
        ("B", "UPDATE", "price", "price:12345678→12345679"),
        ("C", "DELETE", "-", "Deleted record"),
        ("D", "UNCHANGED", "-", "-"),
        ("D", "UPDATE", "stock", "stock:6→5"),
        ("E", "INSERT", "-", "New record"),
    ]


def test_null_against_value_prints_null(spark):
    prev = table(spark, [snap(D1, "A", stock=None)])
    curr = table(spark, [snap(D2, "A", stock=3, upd=D1)])
    row = report(diff_snapshots(prev, curr, ["product_id"], catalogue.COMPARED)).first()
    assert row.details == "stock:null→3"


def test_identical_exports_are_all_unchanged(spark):
    rows = [snap(D1, p) for p in "ABC"]
    pairs = diff_snapshots(table(spark, rows), table(spark, rows), ["product_id"], catalogue.COMPARED)
    assert {r.change_type for r in pairs.collect()} == {"UNCHANGED"}


def test_series_equals_pairwise_comparison(spark):
    rows = [snap(D1, "A"), snap(D1, "B"), snap(D2, "A", price=90), snap(D2, "C"),
            snap(D3, "A", price=90), snap(D3, "C", stock=1), snap(D3, "B")]
    snaps = table(spark, rows)
    series = diff_snapshot_series(snaps, "snapshot_date", ["product_id"], catalogue.COMPARED)
    got = sorted((r.snapshot_date, r.product_id, r.change_type) for r in series.collect())
    expected = []
    for a, b in [(D1, D2), (D2, D3)]:
        pairs = diff_snapshots(snaps.where(F.col("snapshot_date") == a),
                               snaps.where(F.col("snapshot_date") == b), ["product_id"],
                               catalogue.COMPARED)
        expected += [(b, r.product_id, r.change_type) for r in pairs.collect()]
    assert got == sorted(expected)


def test_apply_changes_equals_the_newer_export_reduced(spark, tmp_path):
    rows = [snap(D1, "A"), snap(D1, "B"), snap(D1, "D", stock=1),
            snap(D2, "A", price=90), snap(D2, "C"), snap(D2, "D", stock=1), snap(D2, "D", stock=9),
            snap(D2, "D", stock=9, name=None)]
    path = str(tmp_path / "product_snapshots.parquet")
    table(spark, rows).write.parquet(path)
    applied = sorted(tuple(r) for r in catalogue.apply_product_changes(spark, str(tmp_path)).collect())
    assert [r[0] for r in applied] == ["A", "C", "D"]
    assert applied[2][4] == 9 and applied[2][1] == "Mug"
    assert applied[0][3] == 90


def test_hot_key_pairs_and_null_keys_match_brute_force(spark):
    # One key listed many times on both days, null keys on both days, and single keys.
    prev_rows = ([snap(D1, "HOT", stock=i % 7) for i in range(40)]
                 + [snap(D1, None), snap(D1, None, stock=9), snap(D1, "A"), snap(D1, "B")])
    curr_rows = ([snap(D2, "HOT", stock=i % 5, upd=D1) for i in range(30)]
                 + [snap(D2, None), snap(D2, "A", upd=D1), snap(D2, "C")])
    got = sorted((tuple(r) for r in report(diff_snapshots(
        table(spark, prev_rows), table(spark, curr_rows), ["product_id"],
        catalogue.COMPARED)).collect()), key=repr)

    def kind(old, new):
        differ = [c for i, c in enumerate(catalogue.COMPARED) if old[2 + i] != new[2 + i]]
        return ("UPDATE", ",".join(differ)) if differ else ("UNCHANGED", "-")

    expected = []
    for old in prev_rows:
        partners = [new for new in curr_rows if old[1] is not None and new[1] == old[1]]
        if not partners:
            expected.append((old[1], "DELETE", "-"))
        expected += [(old[1], *kind(old, new)) for new in partners]
    for new in curr_rows:
        if new[1] is None or not any(old[1] == new[1] for old in prev_rows):
            expected.append((new[1], "INSERT", "-"))
    assert sorted(((r[0], r[1], r[2]) for r in got), key=repr) == sorted(expected, key=repr)
    assert sum(1 for r in got if r[0] == "HOT") == 40 * 30
    assert sum(1 for r in got if r[0] is None) == 3
