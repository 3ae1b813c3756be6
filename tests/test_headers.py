"""Header checks on the first line of each drop file."""

from __future__ import annotations

from ledgerspark.operators.headers import check_headers
from ledgerspark.schema import RAW_COLUMNS


def test_missing_extra_reordered_and_empty(spark):
    # Made-up header lines: complete, short, with an extra column, swapped, empty and miscased.
    full = list(RAW_COLUMNS)
    swapped = full.copy()
    swapped[0], swapped[1] = swapped[1], swapped[0]
    rows = [
        ("ok.csv", ",".join(full)),
        ("missing.csv", ",".join(c for c in full if c not in ("date", "year"))),
        ("extra.csv", ",".join(full + ["store_note"])),
        ("swapped.csv", ",".join(swapped)),
        ("zero.csv", None),
        ("case.csv", ",".join(full).replace("region", "Region")),
    ]
    df = spark.createDataFrame(rows, "source_file string, header string")
    got = {r.source_file: (r.missing_columns, r.extra_columns, r.reordered, r.passed) for r in check_headers(df).collect()}
    assert got["ok.csv"] == ([], [], False, True)
    assert got["missing.csv"] == (["date", "year"], [], False, False)
    assert got["extra.csv"] == ([], ["store_note"], False, True)
    assert got["swapped.csv"] == ([], [], True, True)
    assert got["zero.csv"] == (sorted(full), [], False, False)
    assert got["case.csv"] == (["region"], ["Region"], False, False)
