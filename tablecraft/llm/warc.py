r"""Web archives: write WARC files with revisits, read them back verified.

Archives are plain WARC 1.0. Reading splits large files over tasks: every
piece between two occurrences of the magic line ``WARC/1.0`` is a candidate
record, whose headers name its length and so the offset of its successor.
Payloads may hold the magic too, even whole records. So only candidates that
a chain of successors reaches from the start of the file are records: the
chain is followed by pointer jumping over the file's offsets, and what lies
between two reachable starts belongs to the first one's payload.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tablecraft.llm.frames import stored, table
from tablecraft.session import job_dir, ship_package

MAGIC = "WARC/1.0\r\n"
GAP = "\r\n\r\n"
#: Payloads below this many bytes are always stored: a revisit record would hardly be shorter.
REVISIT_BYTES = 1000


def write_archives(pages: DataFrame, path: str, id_col: str, url_col: str, payload_col: str,
                   date: str = "1970-01-01T00:00:00Z", revisit_bytes: int = REVISIT_BYTES) -> None:
    """Write one record for each row to WARC files in the new folder ``path``.

    Of rows with equal payloads of at least ``revisit_bytes``, the one with the
    largest id is stored as a response and the others as revisits of it.
    Repeated rows with that largest id are all responses; a NULL id is
    below all others. A NULL payload is an empty one; a NULL URL has no target line.
    """
    payload = F.coalesce(F.col(payload_col).cast("string"), F.lit(""))
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), payload.alias("payload"))
    rows = rows.withColumn("bytes", F.octet_length("payload")).withColumn(
        "key", F.when(F.col("bytes") >= revisit_bytes, F.sha2("payload", 256)))
    repeated = stored(rows.filter("key is not null").groupBy("key").agg(F.max("id").alias("first"), F.count("*").alias("n"))
                      .filter("n > 1 and first is not null").select("key", "first"), "repeated-payloads")
    rows = rows.join(repeated, "key", "left").withColumn("revisit", F.expr("first is not null and not (id <=> first)"))

    def line(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))

    urn = lambda column: F.concat(F.lit("<urn:page:"), F.coalesce(column.cast("string"), F.lit("")), F.lit(">"))
    http = F.when(F.col("revisit"), F.lit("HTTP/1.1 200 OK" + GAP)).otherwise(F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.col("bytes").cast("string"), F.lit(GAP)))
    body = F.when(F.col("revisit"), F.lit("")).otherwise(F.col("payload"))
    url = F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A")
    record = F.concat(
        F.lit(MAGIC), line("WARC-Type", F.when(F.col("revisit"), F.lit("revisit")).otherwise(F.lit("response"))),
        line("WARC-Record-ID", urn(F.col("id"))), line("WARC-Date", F.lit(date)),
        F.coalesce(line("WARC-Target-URI", url), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.sha1("payload"))),
        line("WARC-Payload-Length", F.col("bytes").cast("string")),
        F.when(F.col("revisit"), F.concat(
            line("WARC-Refers-To", urn(F.col("first"))),
            line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.0/revisit/identical-payload-digest")))).otherwise(F.lit("")),
        line("Content-Type", F.lit("application/http;msgtype=response")),
        F.lit("Content-Length: "), (F.octet_length(http) + F.octet_length(body)).cast("string"), F.lit(GAP),
        http, body)
    rows.select(record).write.option("lineSep", GAP).text(path)


def _follow(pieces: pd.DataFrame) -> pd.DataFrame:
    """Find the records of one file by pointer jumping; return the pieces that aren't whole records.

    ``record`` is the number of the piece that a piece's record begins with,
    or -1 for the empty piece before the first magic.
    """
    pieces = pieces.sort_values(["block", "piece"], ignore_index=True)
    magic, gap = len(MAGIC), len(GAP)
    size = pieces["size"].to_numpy()
    starts = np.cumsum(size + magic) - size - 2 * magic  # of each piece's magic; the first piece has none
    total = starts[-1] + magic + size[-1]
    if size[0] or len(pieces) < 2:
        raise ValueError(f"{pieces['file'][0]} does not start with a record")
    starts, head, length = starts[1:], pieces["head"].to_numpy()[1:], pieces["length"].to_numpy()[1:]
    after = np.where(length >= 0, starts + magic + head + gap + length + gap, -1)
    n = len(starts)
    jump = np.minimum(np.searchsorted(starts, after), n)
    jump = np.where(np.append(starts, total)[jump] == after, jump, n + 1)  # n: end of file, n + 1: nowhere
    jump = np.append(jump, [n, n + 1])
    reached = np.zeros(n + 2, bool)
    reached[0] = True
    for _ in range(int(n).bit_length() + 1):
        reached[jump[reached]] = True
        jump = jump[jump]
    if not reached[n]:
        raise ValueError(f"{pieces['file'][0]}: the chain of records breaks after offset {starts[reached[:n]][-1]}")
    first = np.maximum.accumulate(np.where(reached[:n], np.arange(n), 0))
    numbers = pieces["piece"].to_numpy()
    record = np.append(-1, numbers[1:][first])
    parts = np.append(0, np.bincount(first, minlength=n)[first])
    out = pd.DataFrame({"file": pieces["file"], "piece": numbers, "record": record})
    return out[parts != 1]


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all WARC files in a folder, each verified to lie on its file's chain.

    Returns file, record_type, record_id, target_uri, refers_to, payload_digest and
    payload_length (as the headers state them), and payload, content_digest and
    content_length of what the record holds. A file whose chain does not
    lead from its start to its end raises an error. Payloads stay in the task
    that reads them, but for those in files where a payload holds the magic itself.
    """
    ship_package(spark)
    pieces = spark.read.option("lineSep", MAGIC).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("piece"), "value")
    head = F.substring_index("value", GAP, 1)
    field = lambda name: F.nullif(F.regexp_extract("head", rf"(?im)^{name}:[ \t]*([^\r\n]*)", 1), F.lit(""))

    def inside(pieces: DataFrame) -> DataFrame:
        index = pieces.select("file", "block", "piece", F.octet_length("value").cast("long").alias("size"), head.alias("head"))
        index = index.select("file", "block", "piece", "size", F.octet_length("head").cast("long").alias("head"),
                             F.coalesce(F.expr("try_cast(regexp_extract(head, '(?im)^content-length:[ \\\\t]*([0-9]+)', 1) as long)"),
                                        F.lit(-1)).alias("length"))
        return stored(index.groupBy("file").applyInPandas(_follow, "file string, piece long, record long"), "warc-chains")

    # The numbers of pieces hold for one read only: another may split the files elsewhere. In most files every
    # piece is a record, and no numbers are needed. The others' pieces are stored with their numbers.
    mixed = inside(pieces).filter("record >= 0").select("file").distinct()
    whole = pieces.filter("value != ''").select("file", "value")
    if not mixed.isEmpty():
        whole = whole.join(mixed, "file", "left_anti")
        numbered = stored(pieces.join(mixed, "file", "left_semi"), "warc-pieces")
        others = inside(numbered)
        parts = numbered.join(others.filter("record >= 0"), ["file", "piece"]).groupBy("file", "record").agg(
            F.sort_array(F.collect_list(F.struct("piece", "value"))).alias("parts"))
        joined = parts.select("file", F.array_join(F.transform("parts", lambda x: x["value"]), MAGIC).alias("value"))
        whole = whole.unionByName(numbered.join(others, ["file", "piece"], "left_anti").select("file", "value")).unionByName(joined)
    records = whole.select("file", head.alias("head"), "value")
    block = F.expr(f"substring(value, char_length(head) + {len(GAP) + 1}, "
                   f"char_length(value) - char_length(head) - {2 * len(GAP)})")
    records = records.select("file", "head", block.alias("block"))
    http = F.lower(F.coalesce(field("Content-Type"), F.lit(""))).startswith("application/http")
    payload = F.when(http, F.expr(f"substring(block, instr(block, '\\r\\n\\r\\n') + {len(GAP)})")).otherwise(F.col("block"))
    records = records.select(
        "file", field("WARC-Type").alias("record_type"), field("WARC-Record-ID").alias("record_id"),
        field("WARC-Target-URI").alias("target_uri"), field("WARC-Refers-To").alias("refers_to"),
        field("WARC-Payload-Digest").alias("payload_digest"),
        field("WARC-Payload-Length").cast("long").alias("payload_length"), payload.alias("payload"))
    return records.withColumns({"content_digest": F.sha1("payload"),
                                "content_length": F.octet_length("payload").cast("long")})


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, read the archives back and report each page's record."""
    path = job_dir(spark, "page-archives")
    write_archives(table(spark, tables_dir, "pages"), path, "page_id", "url", "html")
    records = read_archives(spark, path)
    page = lambda column: F.expr(f"try_cast(regexp_extract({column}, '^<urn:page:(-?[0-9]+)>$', 1) as long)")
    revisit = F.col("record_type") == "revisit"
    return records.select(
        page("record_id").alias("page_id"),
        F.when(revisit, F.col("payload_length")).otherwise(F.col("content_length")).alias("payload_bytes"),
        F.when(revisit, F.regexp_replace("payload_digest", "^sha1:", "")).otherwise(F.col("content_digest"))
        .alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"))
