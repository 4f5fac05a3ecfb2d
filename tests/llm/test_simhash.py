"""Near-duplicate groups against a brute-force comparison of all fingerprints."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from indexlab.llm import simhash


def brute_groups(fps: dict[int, int]) -> dict[int, int]:
    """Smallest id reachable over links of at most four bits, by comparing all pairs."""
    group = {i: i for i in fps}
    changed = True
    while changed:
        changed = False
        for a in fps:
            for b in fps:
                if (fps[a] ^ fps[b]).bit_count() <= 4 and group[a] > group[b]:
                    group[a], changed = group[b], True
    return group


def slow_fingerprint(text: str) -> int:
    words = text.lower().split()
    if not words:
        return 0
    grams = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def near_texts(seed: int = 3) -> list[str | None]:
    """Made-up word lists, some copied exactly, some with one word changed."""
    rng = random.Random(seed)
    texts: list[str | None] = []
    for _ in range(30):
        words = [f"w{rng.randrange(5000)}" for _ in range(rng.randrange(60, 400))]
        texts.append(" ".join(words))
        for _ in range(rng.randrange(3)):
            other = list(words)
            other[rng.randrange(len(other))] = "changed"
            texts.append(" ".join(other))
    return texts + [texts[0], texts[4], None, "", "  \n", "one", "ONE", "x " * 20000]


def test_groups_match_brute_force(spark):
    texts = near_texts()
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fp string")
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    fps = {i: slow_fingerprint(t or "") for i, t in enumerate(texts)}
    assert {i: int(r.fingerprint, 16) for i, r in got.items()} == fps
    assert {i: r.component_id for i, r in got.items()} == brute_groups(fps)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(brute_groups(fps).values())


def links_of(spark, fps: list[int]) -> dict[int, int]:
    signed = np.array(fps, np.uint64).view(np.int64).tolist()
    df = spark.createDataFrame([(x,) for x in signed], "fp long")
    from indexlab.llm.components import connected_components
    parts = {r.node: r.component for r in connected_components(simhash.near_links(df)).collect()}
    return {f: parts.get(s, s) for f, s in zip(fps, signed)}


def test_every_distance_up_to_four_is_linked(spark):
    rng = random.Random(5)
    pairs = []
    for bits in list(range(1, 7)) * 40:
        a = rng.getrandbits(64)
        pairs.append((a, a ^ sum(1 << b for b in rng.sample(range(64), bits)), bits))
    group = links_of(spark, [x for a, b, _ in pairs for x in (a, b)])
    assert all((group[a] == group[b]) == (bits <= 4) for a, b, bits in pairs)


def test_crowded_cells_are_linked_exactly(spark, monkeypatch):
    rng = random.Random(7)
    centre = rng.getrandbits(64)
    crowd = {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(6)))
             for _ in range(400)}
    fps = sorted(crowd)
    got = links_of(spark, fps)
    want = brute_groups(dict(enumerate(fps)))
    same = {}
    for i, f in enumerate(fps):
        assert same.setdefault(want[i], got[f]) == got[f]
    assert len(set(got.values())) == len(set(want.values()))


def test_cells_crowded_by_chance_need_no_midpoints(spark, monkeypatch):
    # equal bit counts everywhere, so all share one grid cell, but few are near each other
    rng = random.Random(8)
    fps = [sum((1 + rng.randrange(2)) << 2 * j for j in range(32)) for _ in range(500)]
    fps += [f ^ 3 << 2 * rng.randrange(32) for f in fps[:60]] + [f ^ 3 << 10 ^ 3 << 40 for f in fps[60:90]]
    signed = np.array(fps, np.uint64).view(np.int64)

    def batches(**columns):
        return iter([simhash._batch(**{k: np.asarray(v) for k, v in columns.items()})])

    cell = np.zeros(len(fps), np.int64) + 7
    crowd = list(simhash.linked_in_cells(batches(cell=cell, fp=np.sort(signed))))
    rows = [r for b in simhash.block_cells(iter(crowd)) for r in b.to_pylist()]
    rows.sort(key=lambda r: r["cell"])
    found = [r for b in simhash.linked_in_cells(batches(
        cell=[r["cell"] for r in rows], fp=[r["fp"] for r in rows])) for r in b.to_pylist()]
    assert all(r["u"] != r["v"] for r in found)  # nothing is left for the midpoints
    near = {frozenset((int(a), int(b))) for i, a in enumerate(signed) for b in signed[:i]
            if 0 < ((int(a) ^ int(b)) & (1 << 64) - 1).bit_count() <= 4}
    assert len(near) >= 90 and {frozenset((r["u"], r["v"])) for r in found} == near


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (None, "a b c"), (7, None)],
                                 "doc_id long, text string")
    got = sorted((r.doc_id or -1, r.component_id) for r in simhash.near_duplicates(docs).collect())
    assert got == [(-1, 1), (1, 1), (1, 1), (7, 7)]
    assert simhash.near_duplicates(docs.limit(0)).collect() == []
