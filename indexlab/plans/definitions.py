"""Import hand-kept definition files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from indexlab.session import fresh_folder
from indexlab.sources.csv import read_checked_csv

DEFINITION_FILE = T.StructType([T.StructField(name, T.StringType()) for name in
                                ("source", "commodity_code", "commodity_name", "definition")])


def import_definitions(spark: SparkSession, file: str, write_to: str | None = None) -> DataFrame:
    """Read a definition file into a table of definitions and one of broken records; return both stacked.

    Broken records keep their whole text for whoever mends the file.  The tables are
    ``definitions`` and ``broken`` under ``write_to`` (a new shared folder by default).
    """
    path = write_to or fresh_folder(spark, "definitions")
    rows = read_checked_csv(spark, file, DEFINITION_FILE)
    rows.withColumn("table", F.when(F.col("broken_record").isNull(), "definitions").otherwise("broken")
                    ).write.partitionBy("table").parquet(path)
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)
