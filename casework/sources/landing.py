"""Landing files: header CSV written in parallel and loaded back into tables.

CSV text may hold commas, doubled quotes, line breaks and leading or trailing
blanks.  Writers quote where needed and keep blanks; readers parse quoted line
breaks (``multiLine``), so each file is read whole by one task — a landing
folder should therefore hold many files, which the writer keeps to a bounded
number of rows.  Columns bind by header name, never by position, and each file by its own header: files of one
folder may order their columns differently, lack some or have further ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casework.schemas import CATEGORY_SCHEMA, REQUEST_SCHEMA, UPDATE_SCHEMA

_TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "nullValue": "",
    "timestampNTZFormat": _TS_FORMAT,
    "timestampFormat": _TS_FORMAT,
    "dateFormat": "yyyy-MM-dd",
}

CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "mode": "PERMISSIVE",
    "enforceSchema": "false",  # checks every file's header
}

#: Rows in one landed file, which one task reads.
FILE_ROWS = 500_000


def write_csv(df: DataFrame, path: str, columns: list[str] | None = None) -> None:
    """Write a header CSV dataset into a new folder, in files of at most FILE_ROWS rows."""
    out = df.select(*columns) if columns else df
    out.write.mode("errorifexists").options(**CSV_WRITE_OPTIONS, maxRecordsPerFile=FILE_ROWS).csv(path)


def files_by_header(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """The CSV files under ``path`` by their header line. Reads one line of each file; empty files are left out."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    found, files = {}, fs.listFiles(folder, True)
    while files.hasNext():
        file = files.next().getPath()
        # Spark's writers put unfinished and marker files under names with _ or .
        if any(part.startswith(("_", ".")) for part in file.toString()[len(fs.makeQualified(folder).toString()) :].split("/")):
            continue
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(file), "UTF-8"))
        try:
            header = reader.readLine()
        finally:
            reader.close()
        if header:
            found.setdefault(header, []).append(file.toString())
    return found


def _read_typed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All CSV files under ``path`` with the columns of ``schema``; one scan for each distinct header."""
    reader = spark.read.options(**CSV_READ_OPTIONS).option("inferSchema", "false")
    scans = [_typed(reader.csv(files), schema) for _, files in sorted(files_by_header(spark, path).items())]
    return reduce(DataFrame.unionByName, scans) if scans else spark.createDataFrame([], schema)


def _typed(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name; text stays text, other values parse or become null."""
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            c = F.col(f"`{f.name}`")
            cols.append((c if isinstance(f.dataType, T.StringType) else c.try_cast(f.dataType)).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def load_requests(spark: SparkSession, path: str) -> DataFrame:
    """Raw requests from landed CSV, typed by the 19-column request schema."""
    return _read_typed(spark, path, REQUEST_SCHEMA)


def load_extracts(spark: SparkSession, path: str) -> DataFrame:
    """Weekly extracts landed as CSV, typed by the 21-column schema: columns that a file lacks are null, further ones ignored."""
    return _read_typed(spark, path, UPDATE_SCHEMA)


def load_areas(spark: SparkSession, path: str, sampling_ratio: float = 1.0) -> DataFrame:
    """The areas file with inferred column types (a small, fixed-size file); whole numbers widen to bigint."""
    df = (
        spark.read.options(**CSV_READ_OPTIONS)
        .option("inferSchema", "true")
        .option("samplingRatio", str(sampling_ratio))
        .csv(path)
    )
    return df.select(
        *[
            F.col(f"`{f.name}`").cast("long").alias(f.name) if isinstance(f.dataType, T.IntegerType) else F.col(f"`{f.name}`")
            for f in df.schema.fields
        ]
    )


def load_categories(spark: SparkSession, path: str) -> DataFrame:
    """The category catalog with its declared schema of three nullable strings, bound by header name."""
    return _read_typed(spark, path, CATEGORY_SCHEMA)


def load_landing_tables(spark: SparkSession, store, landing: dict[str, str], version: str) -> dict[str, DataFrame]:
    """Load landed ``requests``, ``areas`` and ``categories`` files, replacing each stored table whole.

    ``landing`` maps each table name to its CSV folder; returns the stored tables.
    """
    loaders = {"requests": load_requests, "areas": load_areas, "categories": load_categories}
    return {name: store.write(name, loaders[name](spark, path), version) for name, path in landing.items()}
