"""The collection of customer profiles that lookups search, and lookups with exact results.

``load_collection`` embeds profiles through the user's model client, keeps the vectors as CSV
and loads typed documents from there. ``lookup_nearest`` answers search requests from
the words of the profiles, without vectors.
"""

from __future__ import annotations

import hashlib
import json
import math
import re
from collections import Counter
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.operators.udf import map_with_client
from tablecraft.operators.word_search import nearest_by_words
from tablecraft.plans.profiles import parse_requests, read_profiles
from tablecraft.session import job_dir, read_table
from tablecraft.sources.sinks import CSV_WRITE_OPTIONS, write_parquet

DIM = 1024
DOCUMENT = "id bigint, email string, city string, search_text string, embedding array<float>"
_CSV_FIELDS = "id bigint, email string, city string, search_text string, embedding string"


class WordCountClient:
    """The default model: counts of hashed words, scaled to length 1. No vector for a text without words."""

    def __init__(self, dim: int = DIM):
        self.dim, self._slots = dim, {}

    def _words(self, text: str) -> Iterator[str]:
        for run in re.findall(r"[^\W_]+", text.lower()):
            # Other numerals, such as fractions, are word characters to ``re`` but part words here.
            yield from [run] if run.isascii() else "".join(c if c.isalpha() or c.isdecimal() else " " for c in run).split()

    def _slot(self, word: str) -> int:
        if word not in self._slots:
            self._slots[word] = int(hashlib.md5(word.encode()).hexdigest()[:8], 16) % self.dim
        return self._slots[word]

    def embed(self, texts: list[str | None]) -> list[list[float] | None]:
        vectors = []
        for text in texts:
            counts = Counter(map(self._slot, self._words(text or "")))
            length = math.sqrt(sum(n * n for n in counts.values()))
            vectors.append([counts[i] / length for i in range(self.dim)] if counts else None)
        return vectors


def _embedded(client, batch: pd.DataFrame) -> pd.DataFrame:
    vectors = client.embed([None if pd.isna(t) else t for t in batch["search_text"]])
    return batch.assign(embedding=[None if v is None else json.dumps([float(x) for x in v]) for v in vectors])


def load_collection(profiles: DataFrame, path: str, client: Callable[[], object] = WordCountClient,
                    dim: int = DIM) -> tuple[DataFrame, DataFrame]:
    """Embed profiles and load them as documents. Returns the collection and what isn't in it (id, reason).

    ``client()`` is called once a task; its ``embed`` takes a list of texts and returns a vector, or
    None, for each. ``path`` gets the folders ``csv``, every profile with its vector as JSON text, and ``documents``,
    the typed collection. Vectors must have ``dim`` elements; profiles with another or none are
    left out. Texts come back as they were, with line breaks, quotes and outer spaces; an empty text is NULL.
    """
    rows = map_with_client(profiles.select("id", "email", "city", "search_text").distinct(), client, _embedded, _CSV_FIELDS)
    # With texts over several lines a file is read as a whole, so files are kept at a moderate size.
    rows.write.options(**CSV_WRITE_OPTIONS, quoteAll="true", maxRecordsPerFile=20_000).csv(f"{path}/csv")
    written = (profiles.sparkSession.read.options(header="true", multiLine="true", escape='"', lineSep="\n", mode="FAILFAST")
               .schema(_CSV_FIELDS).csv(f"{path}/csv"))
    texts = {c: F.nullif(F.col(c), F.lit("")) for c in ("email", "city", "search_text")}
    loaded = written.withColumns(texts | {"embedding": F.from_json("embedding", "array<float>")})
    size = F.size("embedding")
    write_parquet(loaded.filter(size == dim), f"{path}/documents")
    reason = F.when(F.col("embedding").isNull(), "no vector").otherwise(F.format_string("vector of %d elements", size))
    return (profiles.sparkSession.read.schema(DOCUMENT).parquet(f"{path}/documents"),
            loaded.filter(F.col("embedding").isNull() | (size != dim)).select("id", reason.alias("reason")))


def load_profile_collection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The collection of all customer profiles that have a vector."""
    return load_collection(read_profiles(spark, tables_dir), job_dir(spark, "collection"))[0]


def lookup_nearest(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` nearest profiles of each valid search request: request_id, rank, id, distance."""
    requests = parse_requests(read_table(spark, tables_dir, "profile_searches")).filter("status = 200")
    return nearest_by_words(requests.select("request_id", F.col("query").alias("text")),
                            read_profiles(spark, tables_dir).select("id", F.col("search_text").alias("text")), k)
