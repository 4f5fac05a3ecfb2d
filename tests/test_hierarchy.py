"""Weighted tree expansion on a small hand-made forest.

ROOT has children A (0.6) and B (0.4); A has K (0.25) and M (0.75); M has
X (0.5) and Y (0.5); O hangs under the unattached marker with no weight.
"""

from __future__ import annotations

import pytest

from indexlab.operators import hierarchy as h

EDGE_SCHEMA = ("parent_code string, parent_total_weight double, item_code string, "
               "item_weight double, weight_within_parent_index double")
EDGES = [(None, None, "ROOT", None, None), ("ROOT", None, "A", None, 0.6),
         ("ROOT", None, "B", None, 0.4), ("A", None, "K", None, 0.25),
         ("A", None, "M", None, 0.75), ("M", None, "X", None, 0.5), ("M", None, "Y", None, 0.5),
         ("Unknown/None", None, "O", None, None)]


@pytest.fixture(scope="module")
def edges(spark):
    return h.tag_edges(T=spark.createDataFrame(EDGES, EDGE_SCHEMA))


def test_paths_and_levels(spark, edges):
    paths = h.expand_down(edges, 3)
    assert paths.count() == 14
    assert h.descendant_levels(paths, 3).count() == 38
    shares = h.path_shares(h.attach_paths(paths, 3), 3)
    assert shares.count() == 38
    got = {(r.item0, r.level, r.item_x): (r.weight, r.weight_d1, r.weight_d2, r.weight_d3)
           for r in shares.collect()}
    approx = lambda t: tuple(None if v is None else pytest.approx(v) for v in t)
    assert got[("ROOT", 1, "A")] == approx((0.6, 1, None, None))
    assert got[("ROOT", 2, "M")] == approx((0.45, 0.75, 1, None))
    assert got[("ROOT", 3, "X")] == approx((0.225, 0.375, 0.5, 1))
    assert got[("ROOT", 3, "K")] == approx((0.15, 0.25, 1, 1))
    assert got[("ROOT", 3, "B")] == approx((0.4, 1, 1, 1))
    assert got[("O", 2, "O")] == approx((1, 1, 1, None))


def test_expand_up(spark, edges):
    up = h.expand_up(edges, 4)
    assert up.count() == 32
    x = sorted((r.level, r.item, r.weight) for r in up.collect() if r.item0 == "X")
    assert [(l, i) for l, i, _ in x] == [(1, "M"), (2, "A"), (3, "ROOT"), (4, None)]
    assert [w for _, _, w in x[:3]] == [pytest.approx(0.5), pytest.approx(0.375),
                                        pytest.approx(0.225)]
    up4 = {(r.item0, r.level): (r.item, r.weight) for r in up.collect()}
    assert up4[("X", 4)] == (None, None)
    assert up4[("O", 1)] == ("Unknown/None", None) and up4[("O", 2)] == (None, None)


def test_full_depth_agrees_with_fixed_depth(spark, edges):
    full = {(r.item0, r.level, r.item_x): r.weight
            for r in h.descendants_full_depth(edges).collect()}
    assert max(l for _, l, _ in full) == 3
    fixed = {(r.item0, r.level, r.item_x): r.weight
             for r in h.descendant_levels(h.expand_down(edges, 3), 3).collect()}
    assert full.keys() == fixed.keys()
    for k, v in full.items():
        assert v == pytest.approx(fixed[k]) if v is not None else fixed[k] is None


def test_up_and_down_agree_on_ancestor_pairs(spark, edges):
    """A node's compounded share in an ancestor equals the ancestor's
    downward weight of that node at the same distance."""
    down = {(r.item0, r.level, r.item_x): r.weight
            for r in h.descendant_levels(h.expand_down(edges, 3), 3).collect()}
    for r in h.expand_up(edges, 4).collect():
        if r.level > 3:
            continue
        if r.item is not None and r.weight is not None:
            assert down[(r.item, r.level, r.item0)] == pytest.approx(r.weight)


def test_parent_with_many_children(spark):
    # made-up edges: 3,000 children under one root, one of them with a child of its own
    wide = [(None, None, "R", None, None), ("C7", None, "D", None, 0.5)]
    wide += [("R", None, f"C{i}", None, 0.25) for i in range(3000)]
    got = h.expand_down(h.tag_edges(T=spark.createDataFrame(wide, EDGE_SCHEMA)), 2).where("item0 = 'R'").collect()
    assert {(r.item_d1, r.weight_d1, r.item_d2, r.weight_d2) for r in got} == {
        (f"C{i}", 0.25, "D" if i == 7 else f"C{i}", 0.125 if i == 7 else 0.25) for i in range(3000)}
    assert len(got) == 3000


def test_full_depth_walk_stops_on_a_cycle(spark):
    # made-up edges where P and Q are each other's parent
    cyclic = h.tag_edges(T=spark.createDataFrame(
        [("Q", None, "P", None, 0.5), ("P", None, "Q", None, 0.5)], EDGE_SCHEMA))
    with pytest.raises(RuntimeError, match="cycle"):
        h.descendants_full_depth(cyclic)


def test_full_depth_walk_of_odd_and_even_depths(spark, edges):
    # the forest is three edges deep from ROOT; a chain adds an even depth
    got = {(r.item0, r.level, r.item_x) for r in h.descendants_full_depth(edges).collect()}
    assert ("ROOT", 3, "X") in got and ("ROOT", 3, "K") in got
    assert max(level for _, level, _ in got) == 3
    chain = h.tag_edges(T=spark.createDataFrame(
        [(None, None, "A", None, None), ("A", None, "B", None, 2.0),
         ("B", None, "C", None, 3.0), ("C", None, "D", None, 5.0), ("D", None, "E", None, 7.0)],
        EDGE_SCHEMA))
    rows = {(r.item0, r.level, r.item_x): r.weight
            for r in h.descendants_full_depth(chain).collect()}
    assert max(level for _, level, _ in rows) == 4
    assert rows[("A", 4, "E")] == pytest.approx(210.0)
    assert rows[("C", 4, "E")] == pytest.approx(35.0)
    assert rows[("E", 4, "E")] == 1.0
