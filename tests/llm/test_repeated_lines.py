"""Repeated passages against a line-by-line search for earlier runs."""

from __future__ import annotations

import random

from indexlab.llm.repeated_lines import RUN_WORDS, remove_repeats


def brute(docs: list[tuple[int, str | None]]) -> dict[int, str | None]:
    """Remove every common run of whole lines that occurred earlier, by looking up all runs."""
    seen: dict[tuple[str, ...], tuple[int, int]] = {}
    out = {}
    for doc, text in sorted(docs):
        lines = (text or "").split("\n")
        full = [i for i, line in enumerate(lines) if line.split()]
        gone: set[int] = set()
        for k, i in enumerate(full):
            words, run = 0, []
            for j in full[k:]:
                words, run = words + len(lines[j].split()), run + [j]
                if words < RUN_WORDS:
                    continue
                first, end = seen.setdefault(tuple(lines[x] for x in run), (doc, j))
                if first != doc or i > end:
                    gone.update(range(i, j + 1))
        for i, j in zip(full, full[1:]):  # blank lines between removed ones go too
            if {i, j} <= gone:
                gone.update(range(i, j))
        out[doc] = None if text is None else "\n".join(x for i, x in enumerate(lines) if i not in gone)
    return out


def made_up(seed: int) -> list[tuple[int, str | None]]:
    """Invented lines in many orders, with long passages shared between documents."""
    rng = random.Random(seed)
    line = lambda n: " ".join(f"w{rng.randrange(900)}" for _ in range(n))
    common = [line(rng.choice([3, 8, 20, 55])) for _ in range(12)]
    passages = ["\n".join(line(rng.choice([5, 12, 60])) for _ in range(9)) for _ in range(4)]
    docs: list[tuple[int, str | None]] = []
    for i in range(60):
        parts = [line(rng.randrange(1, 40)) for _ in range(rng.randrange(6))]
        parts += rng.sample(common, rng.randrange(4)) + rng.sample(passages, rng.randrange(2))
        rng.shuffle(parts)
        docs.append((i, rng.choice(["\n", "\n\n", "\n \n"]).join(parts)))
    same = line(4)
    return docs + [(90, docs[7][1]), (91, None), (92, ""), (93, "\n".join([same] * 70)),
                   (94, "\n" + line(51) + "\n"), (95, line(30000))]


def test_matches_brute_force(spark):
    for seed in (1, 2):
        docs = made_up(seed)
        df = spark.createDataFrame([(i, t, "kept") for i, t in docs], "doc_id long, text string, line string")
        out = remove_repeats(df)
        assert out.columns == df.columns
        assert {r.doc_id: r.text for r in out.collect()} == brute(docs)


def test_a_repeat_goes_to_its_last_line(spark):
    line = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    passage = "\n".join([line("a", 5), line("b", 94), line("c", 20), line("d", 27)])
    df = spark.createDataFrame([(1, f"x\n{passage}\ny"), (2, f"z\n{passage}\nw")], "doc_id long, text string")
    assert {r.doc_id: r.text for r in remove_repeats(df).collect()} == {1: f"x\n{passage}\ny", 2: "z\nw"}


def test_short_repeats_and_odd_rows_stay(spark):
    passage = " ".join(f"p{i}" for i in range(60))
    rows = [(None, passage), (1, f"a\n{passage}"), (2, "short line"), (3, "short line"),
            (5, f"x\n{passage}\ny"), (5, f"x\n{passage}\ny")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.text) for r in remove_repeats(df).collect())
    assert got == [(0, passage), (1, "a"), (2, "short line"), (3, "short line"), (5, "x\ny"), (5, "x\ny")]
    assert remove_repeats(df.limit(0)).collect() == []
