"""Remove passages of whole lines that stood in an earlier document.

Every line starts a short gram of lines; of the grams that start within a few
words, the one with the least hash is the fingerprint (winnowing).  Two copies of
a long enough run always select a common fingerprint.  Where a fingerprint occurs
twice, the surrounding runs are compared, and all but the first copy are removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from indexlab.llm.rows import read_rows, saved

#: A repeated run of lines is removed from this many words on.
RUN_WORDS = 50
#: Words that a gram spans at least, and that a winnowing window spans.
GRAM_WORDS = 25

_DOC = ["_id", "_hash"]


def _wide_hash(value: Column | str) -> Column:
    """Two hashes side by side: among hundreds of billions of lines, single ones meet by chance."""
    return F.struct(F.xxhash64(value).alias("one"), F.xxhash64(F.lit(1), value).alias("two"))


def line_rows(docs: DataFrame) -> DataFrame:
    """``(_id, _hash, line, line_hash, words, start, next)``: lines with words, how many
    words of the document stand before each, and the next such line."""
    lines = (docs.select("_id", "_hash", F.posexplode(F.split("_text", "\n", -1)).alias("line", "at"))
             .select("_id", "_hash", "line", _wide_hash("at").alias("line_hash"),
                     F.regexp_count("at", F.lit(r"[^ \t-\r]+")).alias("words"))
             .where("words > 0").repartition(*_DOC).distinct())
    by_line = Window.partitionBy(*_DOC).orderBy("line")
    before = by_line.rowsBetween(Window.unboundedPreceding, -1)
    return lines.withColumns({"start": F.coalesce(F.sum("words").over(before), F.lit(0)),
                              "next": F.coalesce(F.lead("line").over(by_line), F.col("line") + 1)})


def repeated_runs(docs: DataFrame) -> DataFrame:
    """``(_id, _hash, runs)``: first and last lines of runs that occurred earlier, and the
    next line with words after each.

    From every line one run reaches ahead and one reaches back, each up to the line
    that brings it to ``RUN_WORDS`` words.  Every line of a longer repeat is in one
    of these runs that lies within the repeat, so their union is the whole repeat.
    """
    def ahead(words: int) -> Window:
        return Window.partitionBy(*_DOC).orderBy("start").rangeBetween(0, words - 1)

    def long_enough(words: int, hashed: Column) -> Column:
        return F.when(F.sum("words").over(ahead(words)) >= words, hashed)

    def run(**fields: Column | str) -> Column:
        return F.struct(*[(F.col(x) if isinstance(x, str) else x).alias(name) for name, x in fields.items()])

    back = Window.partitionBy(*_DOC).orderBy("stop").rangeBetween(1 - RUN_WORDS, 0)
    lines = (line_rows(docs).withColumn("stop", F.col("start") + F.col("words"))
             .select("*", long_enough(GRAM_WORDS, F.xxhash64(F.collect_list("line_hash.one").over(ahead(GRAM_WORDS))))
                     .alias("gram"),
                     long_enough(RUN_WORDS, _wide_hash(F.collect_list("line_hash").over(ahead(RUN_WORDS)))).alias("run"),
                     F.max("stop").over(ahead(RUN_WORDS)).alias("end"),
                     F.max(F.struct("line", "next")).over(ahead(RUN_WORDS)).alias("last"))
             .select("*", F.min(F.when(F.col("gram").isNotNull(), F.struct("gram", "line")))
                     .over(ahead(GRAM_WORDS)).alias("least"))
             .select("*", F.first(F.struct("line", "start", "least")).over(back).alias("top"),
                     _wide_hash(F.collect_list("line_hash").over(back)).alias("back_run")))
    # a run back holds the run ahead from its first line, and with it that line's
    # fingerprint; where the two are the same, one is enough
    longer = F.col("start") - F.col("top.start") >= RUN_WORDS
    lines = (lines.select("_id", "_hash", F.inline(F.array(
        run(line="line", last="last", start="start", end="end", run="run", least="least"),
        run(line="top.line", last=F.struct("line", "next"), start="top.start", end="stop",
            run=F.when(longer, F.col("back_run")), least="top.least"))))
        .where("run is not null")
        .select("_id", "_hash", "line", "last", "start", "end", "run",
                F.col("least.gram").alias("fingerprint"), F.col("least.line").alias("chosen")))
    lines = saved(lines)
    # a fingerprint is shared when it was chosen at two places, here or elsewhere
    place = F.xxhash64("_id", "_hash", "chosen")
    shared = (lines.groupBy("fingerprint").agg(F.min(place).alias("low"), F.max(place).alias("high"))
              .where("low <> high").select("fingerprint"))
    near = lines.join(shared, "fingerprint")
    first = (near.groupBy("run").agg(F.min(F.struct("_id", "_hash", "line", "end")).alias("first"),
                                     F.count("*").alias("copies"))
             .where("copies > 1").drop("copies"))
    same_place = (F.col("_id").eqNullSafe(F.col("first._id")) & (F.col("_hash") == F.col("first._hash"))
                  & (F.col("start") < F.col("first.end")))
    return (near.join(first, "run").where(~same_place).groupBy(*_DOC)
            .agg(F.array_sort(F.collect_list(F.struct(
                "line", F.col("last.line").alias("last"), "last.next"))).alias("runs")))


def _joined(runs: Column) -> Column:
    """Sorted runs made one where they overlap or only blank lines stand between."""
    def add(done: Column, run: Column) -> Column:
        top = F.element_at(done, -1)
        longer = F.struct(top["line"].alias("line"), F.greatest(top["last"], run["last"]).alias("last"),
                          F.greatest(top["next"], run["next"]).alias("next"))
        return F.when((F.size(done) > 0) & (run["line"] <= F.try_element_at(done, F.lit(-1))["next"]),
                      F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))
                      ).otherwise(F.concat(done, F.array(run)))

    return F.aggregate(runs, F.array().cast("array<struct<line:int,last:int,next:int>>"), add)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents without the lines of runs that an earlier document holds.

    Runs of whole lines with at least ``RUN_WORDS`` words go from every place but
    the first, by document id and line; blank lines between removed ones go too.  All rows
    and columns stay, and a text whose every line is repeated becomes empty.  Null
    texts stay null, documents with null ids count as the earliest, and repeated
    rows (same id and text) count as one document, so all keep the same lines.
    """
    keyed = docs.withColumns({"_id": F.col(id_col), "_hash": F.xxhash64(text_col)})
    runs = repeated_runs(keyed.select("_id", "_hash", F.col(text_col).alias("_text"))).select(
        F.col("_id").alias("_run_id"), F.col("_hash").alias("_run_hash"), _joined(F.col("runs")).alias("_runs"))
    lines = F.split(text_col, "\n", -1)

    def between(i: Column) -> Column:
        start = F.when(i == 0, 0).otherwise(F.try_element_at("_runs", F.greatest(i, F.lit(1)))["last"] + 1)
        end = F.coalesce(F.try_element_at("_runs", i + 1)["line"], F.size(lines))
        return F.slice(lines, start + 1, end - start)

    left = F.array_join(F.flatten(F.transform(F.sequence(F.lit(0), F.size("_runs")), between)), "\n")
    return (keyed.join(runs, F.col("_id").eqNullSafe(F.col("_run_id"))
                       & (F.col("_hash") == F.col("_run_hash")), "left")
            .withColumn(text_col, F.when(F.col("_runs").isNull(), F.col(text_col)).otherwise(left))
            .select(*docs.columns))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``documents`` with repeated passages removed, and how many characters went."""
    docs = read_rows(spark, tables_dir, "documents").select(
        "doc_id", "text", F.length("text").alias("chars_before"))
    return remove_repeats(docs).select(
        "doc_id", "text", (F.col("chars_before") - F.length("text")).alias("chars_removed"))
