"""Profiling CSV files and the time to a first purchase, on small made-up inputs."""

from __future__ import annotations

import uuid

from emporia.plans.clickstream import silver_clickstream, time_to_first_purchase
from emporia.plans.quality import profile_table
from emporia.sources.landing import profile_csv_files


def test_profile_counts_records_and_header_fields(spark, scratch_dir):
    files = {"plain": ("a,b,c\n1,2,3\n4,5,6\n", 2, 3), "quoted": ('"a\nb","c,d",e\n"x\ny",2,3\n', 1, 3),
             "single": ("a\n1\n2\n3\n", 3, 1), "ragged": ("a,b\n1\n1,2,3\n", 2, 2), "head": ("a,b,c,d\n", 0, 4)}
    for name, (text, _, _) in files.items():
        with open(f"{scratch_dir}/{name}.csv", "w") as out:
            out.write(text)
    got = {r.table_name: (r.row_count, r.column_count) for r in profile_csv_files(spark, scratch_dir).collect()}
    assert got == {name: (rows, columns) for name, (_, rows, columns) in files.items()}


def test_time_to_purchase_counts_whole_seconds(spark):
    rows = [("a", "u", "page_view", "2024-01-01T00:00:00.900"), ("b", "u", "purchase", "2024-01-01T00:00:01.100"),
            ("c", "v", "page_view", "2024-01-01T00:00:00.100"), ("d", "v", "purchase", "2024-01-01T00:00:02.100")]
    raw = spark.createDataFrame([(*r, None, None, None) for r in rows], "event_id string, user_id string, event_type string, "
                                "timestamp string, product_id string, device string, referrer string")
    assert {r.user_id: r.seconds_to_purchase for r in time_to_first_purchase(silver_clickstream(raw)).collect()} == {"u": 0, "v": 2}


def test_column_profile_counts_every_value(spark):
    rows = [("", 1.5, [1]), (" ", float("nan"), [1]), (None, None, None), ("a", 1.5, [2]), ("A", 0.0, []), ("a", 2.0, [1])]
    profile = profile_table(spark.createDataFrame(rows, "t string, d double, l array<int>"), "made")
    got = {r.column_name: (r.rows, r.nulls, r.blanks, r.distinct_values) for r in profile.collect()}
    assert got == {"t": (6, 1, 2, 4), "d": (6, 1, 0, 4), "l": (6, 1, 0, 3)}
