"""Per-symbol CSV export and its reader.

The export layout is ``<folder>/symbol=<code>/part-*.csv``: one sub-folder per
symbol, a header line in every file, rows in date order, dates as yyyy-MM-dd
and doubles written so that they read back to the same value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quantfold.functions import normalize_symbol
from quantfold.operators.enrich import STORE_FIELDS
from quantfold.sources.tables import VersionedTables

EXPORT_FIELDS = ["date", *STORE_FIELDS]


def export_schema(fields: list[str] = STORE_FIELDS) -> T.StructType:
    """Schema of an exported file; ``symbol`` is the folder's partition column, read as text."""
    return T.StructType(
        [T.StructField("date", T.StringType())]
        + [T.StructField(f, T.DoubleType()) for f in fields]
        + [T.StructField("symbol", T.StringType())]
    )


def write_symbol_files(tables: VersionedTables, df: DataFrame, fields: list[str] = STORE_FIELDS) -> str:
    """Write one headed CSV file set per symbol as a part of ``tables``, not yet published; return its path.

    Rows are clustered by symbol before the write so that each symbol's rows
    land in one task and are sorted by date within it.
    """
    out = df.select("symbol", F.date_format("date", "yyyy-MM-dd").alias("date"), *fields)
    out = out.repartition("symbol").sortWithinPartitions("symbol", "date")
    return tables.write_part("export", out, partition_by=["symbol"], fmt="csv", options={"header": "true"})


def export_by_symbol(spark: SparkSession, df: DataFrame, folder: str, fields: list[str] = STORE_FIELDS) -> str:
    """Write one headed CSV file set per symbol as a new version of ``folder``; return its path.

    The new export becomes current only once every file is written, so a reader
    never sees a mix.
    """
    tables = VersionedTables(spark, folder)
    part = write_symbol_files(tables, df, fields)
    tables.publish({"export": [part]})
    return part


def current_export(spark: SparkSession, folder: str) -> str:
    v = VersionedTables(spark, folder).current()
    if v is None:
        raise FileNotFoundError(f"no export under {folder}")
    return v.tables["export"][0]


def read_symbol_files(spark: SparkSession, path: str, fields: list[str] = STORE_FIELDS) -> DataFrame:
    """Read per-symbol CSV files back as one table with normalized symbols.

    The symbol comes from the ``symbol=<code>`` folder, kept as text (an
    explicit schema stops partition inference from dropping leading zeros).
    Any data file without the ``.csv`` suffix, or a malformed date, fails the job.
    """
    raw = spark.read.schema(export_schema(fields)).option("header", "true").option("mode", "FAILFAST").csv(path)
    # The file listing is metadata, not data: every data file must be a .csv file.
    strays = [f for f in raw.inputFiles() if not f.lower().endswith(".csv")]
    if strays:
        raise ValueError(f"export folder holds data files without the .csv suffix: {strays[:5]}")
    checked = raw
    return checked.select(
        normalize_symbol(F.col("symbol")).alias("symbol"),
        F.to_date(F.col("date"), "yyyy-MM-dd").alias("date"),
        *fields,
    )
