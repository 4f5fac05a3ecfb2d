"""Publisher comparison on a small made-up panel, against a brute-force count."""

from __future__ import annotations

from collections import defaultdict

from indexlab.operators.comparison import compare_publishers

PANEL = ("source string, commodity_code string, unit string, time_period string, value double, "
         "pct_change double, value_2010index double, value_2016index double")
NAMES = ("item_name string, wb_item_code string, imf_item_code string, import_name_wb string, "
         "import_name_wb_index string")


def test_compare_publishers_matches_brute_force(spark):
    # made-up prices: two IMF series of one item, a month only one side has,
    # a quarterly row, a null index, an item without an IMF code
    rows = [
        ("WB", "CU", "$/mt", "2020M01", 10.0, 1.0, 100.0, 90.0),
        ("WB", "CU", "$/mt", "2020M02", 11.0, 2.0, 110.0, None),
        ("WB", "CU", "$/mt", "2020M03", 12.0, None, 120.0, 95.0),
        ("IMF", "PCOPP", "USD", "2020M01", 1.0, 3.0, 104.0, 80.0),
        ("IMF", "PCOPP", "USD", "2020M01", 2.0, 5.0, 106.0, None),
        ("IMF", "PCOPP", "USD", "2020M02", 1.5, None, None, 70.0),
        ("IMF", "PCOPP", "USD", "2020Q1", 1.5, 1.0, 101.0, 71.0),
        ("IMF", "PCOPP", "USD", "2019M12", 1.4, 0.5, 99.0, 69.0),
        ("WB", "ZN", "$/mt", "2020M01", 5.0, 0.0, 50.0, 40.0),
        ("IMF", "PZINC", "USD", "2020M01", 5.0, 0.0, 55.0, 45.0),
    ]
    names = [("Copper", "CU", "PCOPP", None, None), ("Zinc", "ZN", None, None, None),
             ("Tin", None, "PZINC", None, None)]
    panel = spark.createDataFrame(rows, PANEL)
    out = compare_publishers(panel, spark.createDataFrame(names, NAMES))

    def mean(xs):
        xs = [x for x in xs if x is not None]
        return sum(xs) / len(xs) if xs else None

    sides: dict = defaultdict(lambda: defaultdict(list))
    codes = {("WB", "CU"): "Copper", ("IMF", "PCOPP"): "Copper"}
    for src, code, _, tp, _, pct, i10, i16 in rows:
        if (src, code) in codes and "M" in tp:
            sides[(codes[(src, code)], tp)][src].append((i10, i16, pct))
    want = set()
    for (item, tp), by in sides.items():
        w, i = by.get("WB", []), by.get("IMF", [])
        wv = [mean([r[k] for r in w]) if w else None for k in range(3)]
        iv = [mean([r[k] for r in i]) if i else None for k in range(3)]
        gap = [iv[k] - wv[k] if iv[k] is not None and wv[k] is not None else None for k in (0, 1)]
        want.add((item, "CU", "PCOPP", tp, *wv, *iv, *gap, len(w) or None, len(i) or None))
    got = {tuple(r) for r in out.collect()}
    assert got == want
    assert out.columns[:4] == ["item_name", "wb_item_code", "imf_item_code", "time_period"]
