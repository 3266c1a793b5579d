"""Readers for CSV, JSON-array and text files, and file listings.

CSV is read as strings and cast explicitly (or with a declared schema bound
by position); JSON arrays are read whole per file so a record's position in
its file is known; listings use the ``binaryFile`` source without reading
file contents.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablecraft.session import ship_package

CSV_READ_OPTIONS = {"header": "true", "escape": '"', "multiLine": "false", "mode": "PERMISSIVE"}
#: How Spark lists many folders: in so many tasks at most, and without the hosts that hold each file.
LISTING = {"spark.sql.sources.parallelPartitionDiscovery.parallelism": "64", "spark.sql.sources.ignoreDataLocality": "true"}


@contextmanager
def folders_listed_together(spark: SparkSession) -> Iterator[None]:
    """Inside this block, Spark lists many folders in each task instead of one.

    Every task sends some kilobytes to the driver besides what it found. With a folder for each
    landed file, that would be most of what the driver receives.
    """
    before = {key: spark.conf.get(key) for key in LISTING}
    try:
        for key, value in LISTING.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def read_csv_strings(spark: SparkSession, path: str) -> DataFrame:
    """Header CSV with every column read as a string; an empty field is NULL."""
    return spark.read.options(**CSV_READ_OPTIONS).csv(path)


def read_csv_typed(spark: SparkSession, path: str, schema: str | T.StructType,
                   header: bool = True) -> DataFrame:
    """CSV with a declared schema bound by position."""
    return (spark.read.options(**{**CSV_READ_OPTIONS, "header": str(header).lower()})
            .option("enforceSchema", "true").schema(schema).csv(path))


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """CSV with inferred types (costs an extra pass over the files)."""
    return spark.read.options(**CSV_READ_OPTIONS).option("inferSchema", "true").csv(path)


def null_tokens_to_null(c: Column, tokens=("NULL", "null", "")) -> Column:
    """Map any of several NULL spellings to NULL (CSV readers accept only one)."""
    return F.when(~c.isin(list(tokens)), c)


def read_csv_format(spark: SparkSession, path: str, schema: T.StructType,
                    sep: str = ",", null_tokens=("NULL", "null", ""),
                    timestamp_format: str = "yyyy-MM-dd HH:mm:ss.SSSSSS") -> tuple[DataFrame, DataFrame]:
    """A reusable warehouse file format: one header line, several NULL tokens.

    Reads every field as a string, bound to ``schema`` by position, maps the
    NULL tokens to NULL and casts each column. Rows with the wrong number of
    fields are returned separately as rejects (with their raw line), not
    loaded. Returns ``(loaded, rejected)``.
    """
    n = len(schema.fields)
    string_schema = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(n)]
                                 + [T.StructField("_corrupt_record", T.StringType())])
    raw = (spark.read.option("header", "true").option("sep", sep).option("escape", '"')
           .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "_corrupt_record")
           .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
           .option("nullValue", "\u0000").option("emptyValue", "")
           .schema(string_schema).csv(path)
           .withColumn("source_file", F.col("_metadata.file_name")))
    # The CSV parser checks a row's field count only when every field is
    # requested, and Spark refuses queries that read only the corrupt-record
    # column. The reject predicate therefore reads all fields, through a test
    # that is always true.
    reads_all_fields = F.length(F.concat_ws("", *[F.coalesce(F.col(f"_c{i}"), F.lit(""))
                                                  for i in range(n)])) >= 0
    rejected = (raw.filter(F.col("_corrupt_record").isNotNull() & reads_all_fields)
                .select("source_file", F.col("_c0").alias("first_field"), "_corrupt_record"))
    good = raw.filter(F.col("_corrupt_record").isNull())
    exprs = []
    for i, f in enumerate(schema.fields):
        v = null_tokens_to_null(F.col(f"_c{i}"), null_tokens)
        if isinstance(f.dataType, T.TimestampType):
            v = F.try_to_timestamp(v, F.lit(timestamp_format))
        elif not isinstance(f.dataType, T.StringType):
            v = v.try_cast(f.dataType)
        exprs.append(v.alias(f.name))
    return good.select(*exprs, "source_file"), rejected


def parse_json_array(body: Column) -> Column:
    """A JSON array as an array of the elements' compact JSON texts.

    Anything that is not a JSON array (an object, truncated text, plain
    text) gives NULL; ``[]`` gives an empty array.
    """
    return F.from_json(body, "array<string>")


_STRING_OR_SPACE = re.compile(r'("(?:[^"\\]|\\.)*")|\s+')


def split_json_array(text: str | None) -> list[str] | None:
    """The elements of a JSON array exactly as written, but for white space between their tokens.

    Numbers keep all their digits and keys their order. None if the text is no JSON array.
    """
    decoder, elements = json.JSONDecoder(), []
    text = (text or "").strip(" \t\r\n")
    if not text.startswith("["):
        return None
    try:
        at = json.decoder.WHITESPACE.match(text, 1).end()
        more = text[at:at + 1] != "]"
        while more:
            _, end = decoder.raw_decode(text, at)
            elements.append(_STRING_OR_SPACE.sub(r"\1", text[at:end]))
            at = json.decoder.WHITESPACE.match(text, end).end()
            more = text[at:at + 1] == ","
            if more:
                at = json.decoder.WHITESPACE.match(text, at + 1).end()
        return elements if text[at:at + 1] == "]" and at == len(text) - 1 else None
    except ValueError:
        return None


def with_json_elements(df: DataFrame, col: str, name: str = "elements") -> DataFrame:
    """Add the elements of a JSON array column as texts that keep what was written (see ``split_json_array``).

    :func:`parse_json_array` is faster, but writes numbers anew.
    """
    ship_package(df.sparkSession)

    @F.arrow_udf("array<string>")
    def split(texts: pa.Array) -> pa.Array:
        return pa.array([split_json_array(t.as_py()) for t in texts], pa.list_(pa.string()))

    return df.withColumn(name, split(F.col(col)))


def read_json_array_files(spark: SparkSession, path: str, glob: str = "*.json",
                          recursive: bool = True) -> DataFrame:
    """One row per file: ``file_path`` and its elements as JSON texts (NULL if invalid).

    Each file is read whole, so element positions are the positions in the file.
    """
    raw = (spark.read.option("wholetext", "true").option("pathGlobFilter", glob)
           .option("recursiveFileLookup", str(recursive).lower()).text(path))
    return raw.select(F.col("_metadata.file_path").alias("file_path"),
                      parse_json_array(F.col("value")).alias("elements"))


def list_files(spark: SparkSession, path: str, glob: str | None = None,
               recursive: bool = True) -> DataFrame:
    """Paths, sizes and modification times of files under ``path`` (contents not read)."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower())
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(path).select("path", "length", "modificationTime")


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files as one row per line in column ``value``."""
    return spark.read.text(path)
