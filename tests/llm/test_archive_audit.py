"""Damage planted in a replica is located record by record."""

from __future__ import annotations

import hashlib
import random

from indexlab.llm import archive_audit as aa

SCHEMA = "replica string, archive string, offset long, record binary, digest string"


def test_damage_is_located(spark, monkeypatch):
    monkeypatch.setattr(aa, "RANGE_BYTES", 500)
    monkeypatch.setattr(aa, "FANOUT", 3)
    rng = random.Random(1)  # made-up records, some deliberately damaged in the copy
    rows, want = [], {}
    for archive in ("a", "b", "c"):
        offset = 0
        for i in range(300 if archive == "a" else 20):
            record = rng.randbytes(rng.randrange(1, 200))
            fate = rng.randrange(40) if archive != "c" else 9
            rows += [("main", archive, offset, record, "x")] * (fate != 2)
            rows += [("copy", archive, offset, b"!" + record[1:] if fate == 0 else record, "x")] * (fate != 1)
            if fate < 3 and not (fate == 0 and record[:1] == b"!"):
                want[archive, offset] = ("changed", "missing", "extra")[fate]
            offset += len(record)
    got = aa.audit(spark.createDataFrame(rows, SCHEMA), ("main", "copy")).collect()
    assert {(r.archive, r.offset): r.state for r in got} == want and len(got) == len(want)


def test_odd_rows(spark):
    rows = [("main", "a", 0, None, None), ("copy", "a", 0, b"", None), ("main", None, 0, b"x", None),
            ("main", "a", None, b"x", None), ("main", "a", 9, b"x", None), ("main", "a", 9, b"x", None),
            ("copy", "a", 9, b"x", None), ("other", "a", 0, b"y", None)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = aa.audit(df, ("main", "copy")).collect()
    one = hashlib.sha256(b"x").hexdigest()
    assert [(r.offset, r.state, r.first, r.second) for r in got] == [(9, "changed", f"{one},{one}", one)]
    assert aa.audit(df.limit(0), ("main", "copy")).collect() == []
