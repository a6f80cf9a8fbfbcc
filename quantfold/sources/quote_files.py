"""Folders of quote files from many places, read as one table.

Files may differ in their columns and in the order of these.  A file either names the
symbol of each row in a column, or holds one symbol and is named after it.
"""

from __future__ import annotations

import csv
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from quantfold.functions import normalize_symbol
from quantfold.functions.symbols import parse_date

KEYS = ("symbol", "date")


def _headers(spark: SparkSession, path: str, suffix: str) -> dict[str, str]:
    """The header line of every file below ``path``: metadata, one line per file."""
    lines = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", f"*{suffix}").text(path)
    # Only the block that a file starts with holds its header, and a block's lines are read in order.
    starts = lines.select("value", "_metadata.file_path", "_metadata.file_block_start").where("file_block_start = 0")
    return {unquote(r.file_path): r.header for r in starts.groupBy("file_path").agg(F.first("value").alias("header")).collect()}


def _conform(rows: DataFrame) -> DataFrame:
    """Lower-case names, a normalized symbol, a checked date and doubles."""
    name = F.regexp_replace("_metadata.file_name", r"\.[^.]*$", "")
    columns = {c.strip().lower(): F.col(f"`{c}`") for c in rows.columns}
    if "date" not in columns:
        raise ValueError(f"quote files without a date column: {rows.inputFiles()[:5]}")
    symbol = columns.get("symbol", F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B"))))
    values = [c.cast("double").alias(n) for n, c in columns.items() if n not in KEYS]
    return rows.select(normalize_symbol(symbol).alias("symbol"), parse_date(columns["date"]).alias("date"), *values)


def read_quote_files(spark: SparkSession, path: str, suffix: str = ".csv", max_files: int | None = None) -> DataFrame:
    """Read all quote files below ``path`` (or the first ``max_files`` by name) as one table.

    Returns symbol, date and every other column of any file as double, NULL where a
    file lacks it.  Names are matched by header, whatever their order, case and
    surrounding space.  A row's symbol comes from the symbol column, else from the file's
    name; it stays text and is normalized.  Files of one layout are scanned together.  A
    malformed date or number fails the job, and so does a folder without such files.
    """
    if suffix not in (".csv", ".parquet"):
        raise ValueError(f"quote files are .csv or .parquet, not {suffix}")
    if suffix == ".parquet":
        files = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").format("binaryFile").load(path).select("path")
        layouts = {"": sorted(unquote(r.path) for r in files.collect())[:max_files]}
    else:
        layouts = {}
        for file, header in sorted(_headers(spark, path, suffix).items())[:max_files]:
            layouts.setdefault(header, []).append(file)
    tables = []
    for header, files in sorted(layouts.items()):
        if suffix == ".parquet":
            rows = spark.read.option("mergeSchema", "true").parquet(*files) if files else None
        else:
            schema = StructType([StructField(name.strip().lower(), StringType()) for name in next(csv.reader([header]))])
            rows = spark.read.schema(schema).option("header", "true").option("mode", "FAILFAST").csv(files)
        if rows is not None:
            tables.append(_conform(rows))
    if not tables:
        raise FileNotFoundError(f"no {suffix} files below {path}")
    out = tables[0]
    for table in tables[1:]:
        out = out.unionByName(table, allowMissingColumns=True)
    return out
