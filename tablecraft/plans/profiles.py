"""Customer profiles: text forms, embeddings, browsing and semantic lookup.

Profiles carry free ``search_text``. Jobs here derive text forms, embed the
text (``operators.vectors.hashed_embedding``), and answer lookup requests:
each request body is parsed, invalid ones get status 400, valid ones are
embedded with the same embedder and matched to their three nearest
profiles by exact k-NN.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.functions.text import case_forms, char_length, contains_text
from tablecraft.operators import vectors as V
from tablecraft.session import job_dir, read_table
from tablecraft.sources.files import read_text_lines
from tablecraft.sources.sinks import write_text_lines

DIM = 64
MISSING_QUERY = "Missing query"


def read_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "customer_profiles").select("id", "email", "city", "search_text")


def text_forms(profiles: DataFrame) -> DataFrame:
    """Upper, lower and whitespace-stripped search text per distinct profile."""
    forms = case_forms(F.col("search_text"))
    return profiles.dropDuplicates().select("id", forms["upper_text"].alias("upper_text"),
                                            forms["lower_text"].alias("lower_text"),
                                            forms["stripped"].alias("stripped"))


def phrase_presence(profiles: DataFrame, needle: str = "mortgages") -> DataFrame:
    """Case-sensitive phrase test and character length per distinct profile."""
    return profiles.dropDuplicates().select(
        "id", contains_text(F.col("search_text"), needle).alias("has_needle"),
        char_length(F.col("search_text")).cast("int").alias("length"))


def text_lines_roundtrip(spark: SparkSession, profiles: DataFrame, path: str) -> DataFrame:
    """Write non-NULL texts as lines, append them again, read back and count each line."""
    texts = profiles.filter(F.col("search_text").isNotNull())
    write_text_lines(texts, "search_text", path, mode="overwrite")
    write_text_lines(texts, "search_text", path, mode="append")
    return (read_text_lines(spark, path).groupBy(F.col("value").alias("line"))
            .agg(F.count(F.lit(1)).alias("copies")))


def browse(profiles: DataFrame, size: int = 10, fields=("id", "email", "city")) -> DataFrame:
    """A match-all browse: the first ``size`` distinct profiles by id, chosen fields only."""
    return profiles.dropDuplicates().orderBy("id").limit(size).select(*fields)


def embed_profiles(profiles: DataFrame, dim: int = DIM) -> DataFrame:
    """Every profile with an ``embedding`` of its search text (absent text embeds as '')."""
    return V.embed_text(profiles, "search_text", dim)


def parse_requests(requests: DataFrame) -> DataFrame:
    """Request id, status (200 or 400), query and error, from each JSON body.

    A body that is NULL, not a JSON object, lacks ``query`` or has a query that
    is NULL, empty or no string gets 400 with ``Missing query``; a blank but non-empty query
    is accepted.
    """
    body = F.col("body")
    # The parser stops at the end of a value. Inside a list and inside an object, whatever follows
    # the body would have to go on with "," or with two different brackets, so nothing does.
    listed = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    alone = F.try_parse_json(F.concat(F.lit('{"body":'), body, F.lit("}"))).isNotNull() & F.try_variant_get(
        listed, "$[1]", "variant").isNull()
    value = F.try_variant_get(listed, "$[0].query", "variant")
    query = F.when(alone & (F.schema_of_variant(value) == "STRING"), F.try_variant_get(listed, "$[0].query", "string"))
    ok = query.isNotNull() & (query != "")
    return requests.select(
        "request_id", F.when(ok, F.lit(200)).otherwise(F.lit(400)).alias("status"),
        F.when(ok, query).alias("query"), F.when(~ok, F.lit(MISSING_QUERY)).alias("error"))


def semantic_lookup(requests: DataFrame, profiles: DataFrame, k: int = 3, dim: int = DIM) -> DataFrame:
    """Three nearest profiles for each valid request; invalid requests get one 400 row.

    Output: request_id, status, error, rank, id, email, city, distance.
    """
    parsed = parse_requests(requests)
    valid = parsed.filter(F.col("status") == 200)
    queries = valid.select(F.col("request_id").alias("id"), V.hashed_embedding(F.col("query"), dim).alias("vec"))
    corpus_rows = profiles.dropDuplicates(["id"])
    corpus = embed_profiles(corpus_rows, dim).select("id", F.col("embedding").alias("vec"))
    hits = V.knn_join(queries, corpus, k)
    found = (hits.join(corpus_rows.select(F.col("id").alias("neighbor_id"), "email", "city"), "neighbor_id")
             .select(F.col("query_id").alias("request_id"), F.lit(200).alias("status"),
                     F.lit(None).cast("string").alias("error"), "rank",
                     F.col("neighbor_id").alias("id"), "email", "city", "distance"))
    failed = parsed.filter(F.col("status") == 400).select(
        "request_id", "status", "error", F.lit(None).cast("int").alias("rank"),
        F.lit(None).cast("long").alias("id"), F.lit(None).cast("string").alias("email"),
        F.lit(None).cast("string").alias("city"), F.lit(None).cast("double").alias("distance"))
    return found.unionByName(failed)


# --- jobs: (spark, tables_dir) -> DataFrame -------------------------------------

def text_forms_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text_forms(read_profiles(spark, tables_dir))


def phrase_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return phrase_presence(read_profiles(spark, tables_dir))


def text_lines_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    path = f"{out_dir or job_dir(spark, 'profile-lines')}/lines"
    return text_lines_roundtrip(spark, read_profiles(spark, tables_dir), path)


def browse_job(spark: SparkSession, tables_dir: str, size: int = 10) -> DataFrame:
    return browse(read_profiles(spark, tables_dir), size)


def embed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return embed_profiles(read_profiles(spark, tables_dir))


def request_parse_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_requests(read_table(spark, tables_dir, "lookup_requests"))


def semantic_lookup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return semantic_lookup(read_table(spark, tables_dir, "lookup_requests"), read_profiles(spark, tables_dir))


# --- reference SQL (DuckDB) for tests -----------------------------------------

TEXT_FORMS_SQL = r"""
SELECT id, upper(search_text) AS upper_text, lower(search_text) AS lower_text,
       regexp_replace(regexp_replace(search_text, '^\s+', ''), '\s+$', '') AS stripped
FROM (SELECT DISTINCT * FROM customer_profiles)
"""

PHRASE_SQL = """
SELECT id, contains(search_text, 'mortgages') AS has_needle, CAST(length(search_text) AS INTEGER) AS length
FROM (SELECT DISTINCT * FROM customer_profiles)
"""

BROWSE_SQL = """
SELECT id, email, city FROM (SELECT DISTINCT * FROM customer_profiles) ORDER BY id LIMIT 10
"""

REQUEST_PARSE_SQL = """
WITH p AS (
  SELECT request_id,
         CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body->>'query' END AS q
  FROM lookup_requests)
SELECT request_id, CASE WHEN q IS NOT NULL AND q <> '' THEN 200 ELSE 400 END AS status,
       CASE WHEN q IS NOT NULL AND q <> '' THEN q END AS query,
       CASE WHEN q IS NOT NULL AND q <> '' THEN NULL ELSE 'Missing query' END AS error
FROM p
"""
