"""File readers: JSON and CSV, typed on read or kept as text.

Schemas are always supplied for production reads; inference is offered only for
exploration (``scan_json_inferred``).  Folder layouts of the form
``<root>/<column>=<value>/`` are read with partition discovery, so a filter on that
column prunes whole folders before any file is opened.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cadence.functions.casts import strict_cast


def scan_json_auto(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Every JSON-lines file under ``path`` (all sub-folders), keys matched to the schema's
    column names; a malformed line fails the read."""
    return (spark.read.schema(schema).option("mode", "FAILFAST")
            .option("recursiveFileLookup", True).json(path))


def scan_json_partitioned(spark: SparkSession, root: str, schema: StructType,
                          partition_column: str) -> DataFrame:
    """JSON lines laid out as ``<root>/<partition_column>=<value>/...``; the folder value
    becomes a column, and filters on it skip folders."""
    full = StructType(list(schema.fields) + [StructField(partition_column, StringType(), True)])
    return spark.read.schema(full).option("mode", "FAILFAST").option("basePath", root).json(root)


def scan_json_paths(spark: SparkSession, path: str, json_paths: list[str], schema: StructType) -> DataFrame:
    """JSON lines mapped through a list of JSON paths: path *i* fills column *i* of
    ``schema``.  Blank lines are skipped; a malformed line fails the read."""
    if len(json_paths) != len(schema.fields):
        raise ValueError("one JSON path per column is required")
    lines = spark.read.option("recursiveFileLookup", True).text(path).where(F.trim("value") != "")
    parsed = lines.select(F.parse_json("value").alias("v"))
    return parsed.select(*[
        F.variant_get("v", p, field.dataType.simpleString()).alias(field.name)
        for p, field in zip(json_paths, schema.fields)])


def scan_json_inferred(spark: SparkSession, paths: str | list[str], recurse: bool = True,
                       multiline: bool = False) -> DataFrame:
    """JSON records with the schema inferred from the data (exploration only)."""
    return (spark.read.option("recursiveFileLookup", recurse).option("multiLine", multiline)
            .json(paths))


def scan_json_strict(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """JSON lines whose keys match the declared columns regardless of case.

    Each line is parsed into a text map with FAILFAST (a malformed line raises instead
    of yielding NULLs), keys are lower-cased, and each declared column takes the value
    of its lower-cased name, strictly cast to the declared type.
    """
    lines = spark.read.option("recursiveFileLookup", True).text(path).where(F.trim("value") != "")
    parsed = lines.select(F.transform_keys(
        F.from_json("value", "map<string,string>", {"mode": "FAILFAST"}),
        lambda k, v: F.lower(k)).alias("m"))
    return parsed.select(*[
        strict_cast(F.element_at("m", F.lit(f.name.lower())), f.dataType, f.name).alias(f.name)
        for f in schema.fields])


def scan_csv_typed(spark: SparkSession, path: str, schema: StructType, delimiter: str = ",",
                   timestamp_format: str = "yyyy-MM-dd HH:mm:ss") -> DataFrame:
    """CSV files with one header line; columns are bound by position to ``schema``.
    A line that does not fit fails the read."""
    return (spark.read.schema(schema).option("header", True).option("sep", delimiter)
            .option("mode", "FAILFAST").option("escape", '"')
            .option("timestampFormat", timestamp_format)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("enforceSchema", True).option("recursiveFileLookup", True).csv(path))


def scan_csv_partitioned(spark: SparkSession, root: str, schema: StructType, partition_column: str,
                         timestamp_format: str = "yyyy-MM-dd HH:mm:ss") -> DataFrame:
    """Typed CSV laid out as ``<root>/<partition_column>=<value>/``; filters on the
    partition column prune folders."""
    full = StructType(list(schema.fields) + [StructField(partition_column, StringType(), True)])
    return (spark.read.schema(full).option("header", True).option("mode", "FAILFAST")
            .option("escape", '"').option("timestampFormat", timestamp_format)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("basePath", root).csv(root))


def scan_csv_month(spark: SparkSession, root: str, schema: StructType, year: int, month: int,
                   partition_column: str = "source_file",
                   template: str = "trips/{year:04d}/{month:02d}/trips.csv") -> DataFrame:
    """The rows of one year/month file of a partitioned CSV layout.  The equality filter
    on the partition column means only that month's folder is listed and read."""
    wanted = template.format(year=year, month=month)
    return (scan_csv_partitioned(spark, root, schema, partition_column)
            .where(F.col(partition_column) == wanted))


def scan_csv_directory(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Every CSV file under ``path`` (all sub-folders) with one header line per file, every
    field kept as text exactly as written, plus ``file_name``, its file's name without folders.  A file that
    Spark wrote as a folder of parts goes by the folder's name.

    Quoted fields may hold commas and doubled quotes; blank fields are ``''``, never NULL.
    """
    schema = StructType([StructField(c, StringType(), True) for c in columns])
    df = (spark.read.schema(schema).option("header", True).option("escape", '"')
          .option("encoding", "UTF-8").option("mode", "FAILFAST").option("multiLine", False)
          .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
          .option("recursiveFileLookup", True).csv(path))
    # Spark reads both a quoted empty field and a bare blank as NULL; in these all-text
    # files a blank is always the empty string.
    return df.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in columns],
                     F.regexp_extract("_metadata.file_path", "([^/=]+?)(/part-[^/]*)?$", 1).alias("file_name"))


def scan_json_backfill(spark: SparkSession, root: str, schema: StructType, start: date, end: date,
                       partition_column: str = "source_file") -> DataFrame:
    """JSON lines of the daily files dated ``start`` to ``end`` (inclusive) in a layout of
    ``<root>/<partition_column>=<file name>/`` folders, the date taken from the file name.

    The date filter is on the partition column, so only folders in the range are
    listed and read; dates without a file are simply absent.
    """
    from cadence.functions.time import date_in_text
    files = scan_json_partitioned(spark, root, schema, partition_column)
    file_date = date_in_text(partition_column)
    return files.where((file_date >= F.lit(start)) & (file_date <= F.lit(end)))

