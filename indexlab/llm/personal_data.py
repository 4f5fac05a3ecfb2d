"""Find personal data by patterns, and more of it by weak supervision.

Fixed patterns give the base spans.  Looser patterns give candidates on which
three labelers vote: the span's shape, lists of known values and the words
before it.  Expectation-maximisation estimates how reliable each labeler is, its
posteriors train a span classifier, and the classifier decides on the candidates.
Votes are counted per pattern of votes, so training sees a small summary of all
documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from indexlab.llm.rows import read_rows

KINDS = ("email", "ip", "card", "phone", "name", "secret")

_LOCAL = "[A-Za-z0-9._%+-]"
#: Leftmost matches, not overlapping.  Possessive quantifiers and the look-behind
#: keep a long run of fitting characters from being tried again at each of them.
BASE = {
    "email": rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Ends of key names whose values are secret, and the characters of a value.
_KEY = "token|secret|passw(?:or)?d|pwd|passphrase|credential|api[_.-]?key|access[_.-]?key|private[_.-]?key|auth"
_VALUE = "[A-Za-z0-9][A-Za-z0-9+/=_.~!@#$%^&*-]{7,}+"
#: Looser patterns for candidates: written-out addresses, national numbers, titled names,
#: values that a secret key is set to.
LOOSE = {
    "email": rf"(?<!{_LOCAL}){_LOCAL}++ ?[(\[]at[)\]] ?[A-Za-z0-9-]++(?: ?(?:\.|[(\[]dot[)\]]) ?[A-Za-z0-9-]++)++",
    "phone": r"(?<![0-9A-Za-z+.-])\(?0?[0-9]{2,4}\)?[ .-][0-9]{3,4}[ .-][0-9]{3,4}(?![0-9A-Za-z-])",
    "name": r"(?<!\p{L})(?:Mr|Mrs|Ms|Dr|Herr|Frau|Señora?|Monsieur|Madame)\.? \p{Lu}\p{Ll}++(?: \p{Lu}\p{Ll}++)?+",
    "secret": rf"""(?i:{_KEY})["']?+[ \t]{{0,3}}+[=:][ \t]{{0,3}}+["']?+{_VALUE}""",
}
#: What a text must hold for any match; texts without it need no further search.
NEEDED = {BASE["email"]: "@", BASE["ip"]: r"[0-9]\.[0-9]", BASE["card"]: "[0-9][ -]?[0-9]",
          BASE["phone"]: r"\+[0-9]", LOOSE["email"]: r"[(\[]at[)\]]", LOOSE["phone"]: "[0-9][0-9]",
          LOOSE["name"]: r"(?:M|Dr|Herr|Frau|Señor)[a-z.]* \p{Lu}",
          LOOSE["secret"]: rf"""[=:](?<=(?i:{_KEY})["']?[ \t]{{0,3}}[=:])"""}  # looks back from few places
#: Given names and top-level domains that speak for a span.
GIVEN_NAMES = ("Anna", "Carlos", "Claire", "David", "Elena", "Hans", "James", "Jean", "John", "José", "Juan",
               "Julia", "Karl", "Laura", "Louis", "Maria", "Marie", "Mary", "Michael", "Paul", "Peter", "Pierre",
               "Robert", "Sarah", "Sofia", "Thomas")
DOMAINS = ("com", "de", "edu", "es", "eu", "fr", "gov", "net", "org", "uk")
#: Values that are no secrets: names, types and stand-ins.
PLAIN_VALUE = r"^[a-z_.-]+$|^x{4}|change.?me|^your"
#: Words before a secret value that mark it as made up.
MADE_UP = "example|sample|dummy|placeholder|fake"
#: Words before a span that speak for and against it.
NEAR = "call|phone|tel|mobile|fax|contact|mail|write to|reach|name|signed|anruf|telefon|appel|llam"
NOT_NEAR = "version|isbn|issn|order|page|figure|table|section|chapter|serial|part no|equation"
CONTEXT_CHARS = 30

LABELERS = ("shape", "listed", "context")
EM_ROUNDS, FIT_ROUNDS = 50, 300
ACCEPT = 0.5

_SPAN = "array<struct<start:int,end:int,text:string>>"


def matches(text: Column, pattern: str) -> Column:
    """``(start, end, text)`` of every match, in characters with the end exclusive."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.slice(F.split(text, pattern, -1), 1, F.size(found))

    def add(seen: Column, pair: Column) -> Column:
        start = seen["at"] + pair["gap"]
        end = start + F.length(pair["text"])
        span = F.struct(start.alias("start"), end.alias("end"), pair["text"].alias("text"))
        return F.struct(end.alias("at"), F.concat(seen["spans"], F.array(span)).alias("spans"))

    pairs = F.zip_with(gaps, found, lambda g, m: F.struct(F.length(g).alias("gap"), m.alias("text")))
    none = F.array().cast(_SPAN)
    spans = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("spans")),
                        add, lambda seen: seen["spans"])
    return F.when(text.rlike(NEEDED[pattern]), spans).otherwise(none)


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether the digits pass the check sum of card numbers."""
    def add(total: Column, i: Column) -> Column:
        d = F.substring(digits, -i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 1, d).otherwise(2 * d - F.when(d > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def valid(kind: str, text: Column) -> Column:
    """Whether a base match of the kind holds what it should."""
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
        return text.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.length(_digits(text)).between(12, 19) & luhn(_digits(text))
    if kind == "phone":
        return F.length(_digits(text)).between(9, 15)
    return F.lit(True)


def base_spans(text: Column) -> Column:
    """``(start, kind, end)`` of all valid base matches; ``kind`` is the place in ``KINDS``."""
    def of(kind: str) -> Column:
        fitting = F.filter(matches(text, BASE[kind]), lambda s: valid(kind, s["text"]))
        return F.transform(fitting, lambda s: F.struct(
            s["start"], F.lit(KINDS.index(kind)).alias("kind"), s["end"]))

    return F.array_sort(F.concat(*map(of, BASE)))


def _votes(kind: str, text: Column, before: Column) -> list[Column]:
    """1 for personal data, 0 against, -1 for no opinion; one per labeler."""
    if kind == "secret":
        mixed = text.rlike("[0-9]") & text.rlike("[A-Za-z]") & (F.length(text) >= 12)
        return [F.when(mixed, 1).otherwise(0), F.when(F.lower(text).rlike(PLAIN_VALUE), 0).otherwise(1),
                F.when(before.rlike(MADE_UP), 0).otherwise(-1)]
    digits = F.length(_digits(text))
    shape = {"email": F.lit(1), "phone": F.when(digits.between(9, 12), 1).otherwise(0), "name": F.lit(-1)}[kind]
    listed = {"email": F.when(text.rlike(rf"[. )\]](?:{'|'.join(DOMAINS)})$"), 1).otherwise(0), "phone": F.lit(-1),
              "name": F.when(text.rlike(rf" (?:{'|'.join(GIVEN_NAMES)})(?: |$)"), 1).otherwise(-1)}[kind]
    context = F.when(before.rlike(NOT_NEAR), 0).when(before.rlike(NEAR), 1).otherwise(-1)
    return [shape, listed, context]


def candidate_spans(text: Column, base: Column) -> Column:
    """Loose matches clear of base spans, with their votes and a class of length."""
    def described(kind: str) -> Column:
        def describe(s: Column) -> Column:
            before = F.lower(F.substring(text, F.greatest(s["start"] - CONTEXT_CHARS, F.lit(0)) + 1,
                                         F.least(s["start"], F.lit(CONTEXT_CHARS))))
            return F.struct(s["start"], F.lit(KINDS.index(kind)).alias("kind"), s["end"],
                            F.least(F.length(s["text"]) / 8, F.lit(4)).cast("int").alias("size"),
                            *[v.alias(name) for name, v in zip(LABELERS, _votes(kind, s["text"], before))])

        found = matches(text, LOOSE[kind])
        if kind == "secret":  # the value alone, without its key
            value = lambda s: F.regexp_extract(s["text"], rf"""[=:][ \t]*["']?({_VALUE})$""", 1)
            found = F.transform(found, lambda s: F.struct((s["end"] - F.length(value(s))).alias("start"), s["end"],
                                                          value(s).alias("text")))
        clear = F.filter(found, lambda s: ~F.exists(
            base, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
        return F.transform(clear, describe)

    return F.concat(*map(described, LOOSE))


def reliabilities(votes: Iterable[tuple[int, tuple[int, ...], float]]) -> dict[tuple[int, tuple[int, ...]], float]:
    """Chance of personal data for each (kind, votes), from ``(kind, votes, times)``.

    Expectation-maximisation over one hidden truth per span: every labeler has a
    hit rate and a false-alarm rate, every kind a base rate.  Prior counts stand
    for a labeler that is right four times in five.
    """
    rows = list(votes)
    right, rates = [(0.8, 0.2)] * len(LABELERS), {k: 0.5 for k, _, _ in rows}
    chance: dict[tuple[int, tuple[int, ...]], float] = {}
    for _ in range(EM_ROUNDS):
        for kind, vote, _ in rows:
            yes, no = rates[kind], 1 - rates[kind]
            for v, (hit, alarm) in zip(vote, right):
                if v >= 0:
                    yes, no = yes * (hit if v else 1 - hit), no * (alarm if v else 1 - alarm)
            chance[kind, vote] = yes / (yes + no)
        for i in range(len(LABELERS)):
            seen = [(chance[k, v], v[i], n) for k, v, n in rows if v[i] >= 0]
            right[i] = ((8 + sum(p * v * n for p, v, n in seen)) / (10 + sum(p * n for p, _, n in seen)),
                        (2 + sum((1 - p) * v * n for p, v, n in seen)) / (10 + sum((1 - p) * n for p, _, n in seen)))
        for kind in rates:
            own = [(chance[k, v], n) for k, v, n in rows if k == kind]
            rates[kind] = (1 + sum(p * n for p, n in own)) / (2 + sum(n for _, n in own))
    return chance


def _features(kind: int, size: int, votes: tuple[int, ...]) -> list[str]:
    return ["always", f"kind {kind}", f"size {size}", *[f"{name} {v}" for name, v in zip(LABELERS, votes)]]


def fit_span_classifier(rows: list[tuple[int, int, tuple[int, ...], int]]) -> dict[str, float]:
    """Logistic weights by feature, from ``(kind, size, votes, times)`` and the labelers' posteriors."""
    chance = reliabilities([(k, v, n) for k, _, v, n in rows])
    weights = {f: 0.0 for k, s, v, _ in rows for f in _features(k, s, v)}
    total = sum(n for *_, n in rows)
    for _ in range(FIT_ROUNDS):
        slope = dict.fromkeys(weights, 0.0)
        for kind, size, votes, n in rows:
            names = _features(kind, size, votes)
            p = 1 / (1 + math.exp(-sum(weights[f] for f in names)))
            for f in names:
                slope[f] += (chance[kind, votes] - p) * n / total
        weights = {f: w + 2.0 * slope[f] - 0.001 * w for f, w in weights.items()}
    return weights


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, base, added)``: spans ``(start, kind, end)`` of every document, by start and kind.

    ``base`` holds the valid pattern matches, ``added`` what the trained classifier
    takes besides, never over a base span.  ``kind`` counts in ``KINDS``; ends are
    exclusive.  Null and empty texts have no spans, repeated rows are searched
    alike, and without candidates nothing is trained.
    """
    found = (docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
             .withColumn("base", base_spans(F.col("text")))
             .withColumn("candidates", candidate_spans(F.col("text"), F.col("base"))))
    keys = ["c.kind", "c.size", *[f"c.{x}" for x in LABELERS]]
    votes = found.select(F.explode("candidates").alias("c")).groupBy(*keys).count().collect()  # few patterns
    weights = fit_span_classifier([(r[0], r[1], tuple(r[2:5]), r[5]) for r in sorted(votes)])
    taken = [(r[0], r[1], *r[2:5]) for r in votes
             if sum(weights[f] for f in _features(r[0], r[1], tuple(r[2:5]))) >= math.log(ACCEPT / (1 - ACCEPT))]

    def accept(c: Column) -> Column:
        chosen = F.lit(False)
        for pattern in taken:
            fits = F.lit(True)
            for name, value in zip(("kind", "size", *LABELERS), pattern):
                fits = fits & (c[name] == value)
            chosen = chosen | fits
        return chosen

    span = lambda c: F.struct(c["start"], c["kind"], c["end"])
    return found.select(F.col("id").alias(id_col), "base",
                        F.array_sort(F.transform(F.filter("candidates", accept), span)).alias("added"))


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    name = lambda s: F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1)
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name(s), s["start"], s["end"])), ",")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every row of ``documents``: counts, a digest and all spans."""
    found = find_personal_data(read_rows(spark, tables_dir, "documents").select("doc_id", "text"))
    count = lambda n: F.size(F.filter("base", lambda s: s["kind"] == n)).cast("long")
    return found.select(
        "doc_id", *[count(KINDS.index(k)).alias(f"n_{k}") for k in BASE],
        F.sha2(written(F.col("base")), 256).alias("base_sha256"),
        written(F.array_sort(F.concat("base", "added"))).alias("spans"))
