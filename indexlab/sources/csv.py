"""Quoted CSV tables with a header row.

Text is quoted on output, embedded quotes are doubled, and null is the bare
token ``NA``: a quoted ``""`` is an empty text, a bare ``NA`` is null.  Readers
cannot tell a quoted token from a bare one, so a text that is the token itself
is written with a backslash before it (``"\\NA"``), which reading takes off again.
Fields may span lines.  Spaces at either end of a field are kept both ways.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_TOKEN = "NA"


def _mark_token(text: Column, null_token: str) -> Column:
    """One more backslash before a text that is the null token, marked or not."""
    return F.regexp_replace(text, rf"^(\\*{re.escape(null_token)})\z", r"\\$1") if null_token else text


def _unmark_token(text: Column, null_token: str) -> Column:
    return F.regexp_replace(text, rf"^\\(\\*{re.escape(null_token)})\z", "$1") if null_token else text


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType | None = None,
                   null_token: str = NULL_TOKEN) -> DataFrame:
    """Read a quoted CSV file or folder with a header.

    With a schema the columns are declared; without one, types are inferred
    (which costs an extra pass over the data).
    """
    reader = (spark.read.option("header", True).option("nullValue", null_token)
              .option("quote", '"').option("escape", '"').option("multiLine", True)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              .option("encoding", "UTF-8"))
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", False)
    else:
        reader = reader.option("inferSchema", True)
    rows = reader.csv(path)
    return rows.select(*[
        _unmark_token(F.col(f.name), null_token).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in rows.schema])


def csv_lines(df: DataFrame, null_token: str = NULL_TOKEN, sep: str = ",",
              quote: str = '"') -> DataFrame:
    """One column ``value`` holding each row as a CSV line.

    Every non-null text is quoted with embedded quotes doubled (the empty
    text becomes ``""``); other values are written as Spark casts them to
    text; null is the bare ``null_token``.
    """
    fields = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.StringType):
            c = _mark_token(c, null_token)
            text = F.concat(F.lit(quote), F.replace(c, F.lit(quote), F.lit(quote * 2)), F.lit(quote))
        else:
            text = c.cast("string")
        fields.append(F.coalesce(text, F.lit(null_token)))
    return df.select(F.concat_ws(sep, *fields).alias("value"))


def _with_header(header: str):
    import pyarrow as pa

    def prepend(batches):
        first = True
        for batch in batches:
            if first:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([header], batch.schema.field(0).type)], schema=batch.schema)
                first = False
            yield batch
    return prepend


def write_csv_table(df: DataFrame, path: str, null_token: str = NULL_TOKEN,
                    mode: str = "overwrite", sep: str = ",", compression: str = "none") -> None:
    """Write a CSV folder with a header, all text quoted, nulls as a bare ``null_token``.

    Final dashboard outputs use an empty ``null_token``; raw snapshots use
    ``NA``.  Lines are formatted by Spark expressions (Spark's CSV writer
    would quote the null token along with the text); each output file gets
    the header line first, added as it streams through Arrow.  A table without
    rows gets one file that holds the header.  ``compression`` may be ``gzip``, which
    Spark and the usual CSV readers unpack by themselves.
    """
    header = sep.join('"' + c.replace('"', '""') + '"' for c in df.columns)
    write_lines(csv_lines(df, null_token, sep), header, path, mode, compression)


def write_lines(lines: DataFrame, header: str, path: str, mode: str = "overwrite",
                compression: str = "none") -> None:
    """Write a folder of text files from one column of lines, each file with the header line first."""
    lines.mapInArrow(_with_header(header), "value string").write.mode(mode).option("compression", compression).text(path)
    written = lines.sparkSession.read.text(path)
    if written.isEmpty():  # no task had a row to put the header before
        only = lines.sparkSession.range(1).select(F.lit(header).alias("value"))
        only.write.mode("append").option("compression", compression).text(path)


def read_checked_csv(spark: SparkSession, path: str, schema: T.StructType,
                     broken_col: str = "broken_record") -> DataFrame:
    """Read a hand-kept CSV file of quoted texts and keep the records that have too few or too many fields.

    Good records give the columns of ``schema``, which are texts, and a null
    ``broken_col``.  Any other record gives nulls and its whole text, quotes included.
    Fields may hold commas, doubled quotes and line breaks, so a file is read by one
    task; a folder of files is read by many.
    """
    nothing = "\x01"  # never written, so an empty text stays empty
    whole = T.StructType([*schema, T.StructField(broken_col, T.StringType())])
    rows = (spark.read.schema(whole).option("header", True).option("multiLine", True).option("lineSep", "\n")
            .option("quote", '"').option("escape", '"').option("nullValue", nothing).option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", broken_col).option("encoding", "UTF-8").csv(path))
    return rows.select(*[F.when(F.col(broken_col).isNull(), F.col(c)).alias(c) for c in schema.names], broken_col)


def read_tagged_sources(spark: SparkSession, paths_by_source: Mapping[str, str], schema: T.StructType,
                        fmt: str = "parquet") -> DataFrame:
    """Read one same-shaped table per publisher in a single scan, with the publisher as ``source``.

    The publisher is told by the path that each row was read from, so the last
    parts of the paths must differ.
    """
    reader = spark.read.schema(schema)
    rows = (reader.option("header", True).option("nullValue", NULL_TOKEN).option("escape", '"') if fmt == "csv"
            else reader).format(fmt).load(list(paths_by_source.values()))
    place = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    source = F.lit(None).cast("string")
    for name, path in paths_by_source.items():
        last = path.rstrip("/").rpartition("/")[2]
        source = F.when(F.concat(place, F.lit("/")).contains(f"/{last}/"), F.lit(name)).otherwise(source)
    return rows.select(source.alias("source"), *schema.names)
