"""Write pages as WARC archives and read them back, records in segments included.

A page is an HTTP response in chunked transfer framing. A response longer than a segment goes
on in continuation records. A payload that an earlier page has already stored is a revisit
record without a body. Every record has an identifier of its own, also where rows repeat a page
id. Reading parses each archive record by record, groups the segments of a response by the
identifier of the record they continue, puts them in order, compares their length with the
stated total, and decodes the framing; a body without transfer framing is taken as it is.

Archives are gzip files written by Spark's text writer: a record ends with two line breaks,
which are the writer's line separator.

Defined results: a NULL payload is empty; rows that repeat an id are records of their own; of
equal payloads those with the smallest id are responses. A response whose segments or framing
are damaged has a NULL payload and ``complete`` false. Without a SHA-256 digest in hexadecimal
digits, a response is complete if its segments and framing are. Records of other kinds, such as
requests, are left out. Page ids are NULL in archives that name their records otherwise.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkmart.llm.text import or_empty, read_table
from linkmart.session import run_dir

END = "\r\n"
#: Least bytes of a payload that may be stored as a revisit.
MIN_REVISIT_BYTES = 100
#: Characters of a response in one record and in one transfer chunk, and records per archive.
SEGMENT_CHARS, CHUNK_CHARS, RECORDS_PER_FILE = 32_768, 4_096, 1_000

#: Kinds of record that reading returns or joins up.
KINDS = ("response", "revisit", "continuation")
RECORD = (
    "record string, id long, type string, segment int, total_length long, refers_to long, digest string, block binary"
)


def _header(**fields: object) -> str:
    named = {k.replace("_", "-"): v for k, v in fields.items() if v is not None}
    return "WARC/1.1" + END + "".join(f"{k}: {v}{END}" for k, v in named.items()) + END


def _chunked(payload: str) -> str:
    parts = [payload[i : i + CHUNK_CHARS] for i in range(0, len(payload), CHUNK_CHARS)]
    return "".join(f"{len(p.encode()):x}{END}{p}{END}" for p in parts) + f"0{END}{END}"


def unchunked(body: bytes) -> bytes | None:
    """The payload in a chunked body; None if the framing is damaged."""
    parts, at = [], 0
    while (line := body.find(b"\r\n", at)) >= 0 and re.fullmatch(rb"[0-9a-fA-F]+(?:;.*)?", body[at:line]):
        size = int(body[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[line + 2 : line + 2 + size])
        at = line + 2 + size + 2
        if len(parts[-1]) < size or body[at - 2 : at] != b"\r\n":
            return None
    return None


def _records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """WARC records of pages with ``id, row, uri, payload, digest, refers_to, refers_to_row``."""
    urn = lambda page_id, row: f"urn:page:{'' if page_id is None else int(page_id)}:{int(row)}"
    for pages in batches:
        out = []
        for page in pages.astype(object).where(pages.notna(), None).itertuples():
            name = f"<{urn(page.id, page.row)}>"
            uri = re.sub(r"\s", "%20", page.uri or "urn:unknown")
            same = {"WARC_Target_URI": uri, "WARC_Payload_Digest": f"sha256:{page.digest}"}
            if page.refers_to is not None:
                block = f"HTTP/1.1 200 OK{END}Content-Length: {int(page.n_bytes)}{END}{END}"
                first = _header(WARC_Type="revisit", WARC_Record_ID=name, WARC_Refers_To=f"<{urn(page.refers_to, page.refers_to_row)}>",
                                Content_Length=len(block.encode()), **same)
                out.append(first + block)
                continue
            block = f"HTTP/1.1 200 OK{END}Transfer-Encoding: chunked{END}{END}" + _chunked(page.payload)
            parts = [block[i : i + SEGMENT_CHARS] for i in range(0, len(block), SEGMENT_CHARS)]
            for k, part in enumerate(parts, 1):
                segment = k if len(parts) > 1 else None
                last = len(block.encode()) if segment == len(parts) else None
                origin = name if k > 1 else None
                record = f"<{urn(page.id, page.row)}:{k}>" if k > 1 else name
                out.append(_header(WARC_Type="continuation" if k > 1 else "response", WARC_Record_ID=record,
                                   WARC_Segment_Number=segment, WARC_Segment_Origin_ID=origin,
                                   WARC_Segment_Total_Length=last, Content_Length=len(part.encode()), **same) + part)
        yield pd.DataFrame({"value": out}, dtype=object)


def write_archives(pages: DataFrame, path: str, id_col: str, uri_col: str, payload_col: str) -> None:
    """Write a record per row of ``pages`` to gzip archives in the folder ``path``."""
    payload = or_empty(payload_col)
    rows = pages.select(
        F.col(id_col).cast("long").alias("id"), F.monotonically_increasing_id().alias("row"), F.col(uri_col).alias("uri"), payload.alias("payload"),
        F.octet_length(payload).alias("n_bytes"), F.sha2(payload, 256).alias("digest"),
    )
    stored = rows.where(F.col("n_bytes") >= MIN_REVISIT_BYTES).groupBy("digest").agg(
        F.min("id").alias("first"), F.min_by("row", "id").alias("refers_to_row"), F.count("*").alias("n")
    )
    rows = rows.join(stored.where("n > 1").drop("n"), "digest", "left")
    rows = rows.withColumn("refers_to", F.when(F.col("id") != F.col("first"), F.col("first"))).drop("first")
    rows = rows.withColumn("payload", F.when(F.col("refers_to").isNull(), F.col("payload")))
    records = rows.mapInPandas(_records, "value string")
    records.write.option("lineSep", END + END).option("compression", "gzip").option(
        "maxRecordsPerFile", RECORDS_PER_FILE
    ).text(path)


def parse_archive(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields, their names in lower case, and block of each record of an archive."""
    at = 0
    while (start := data.find(b"WARC/", at)) >= 0:
        end = data.index(b"\r\n\r\n", start)
        fields = dict(line.split(": ", 1) for line in data[start:end].decode().split(END)[1:])
        fields = {k.lower(): v for k, v in fields.items()}
        at = end + 4 + int(fields["content-length"])
        yield fields, data[end + 4 : at]


def _unzipped(data: bytes) -> bytes:
    parts = []
    while data:
        member = zlib.decompressobj(wbits=31)
        parts.append(member.decompress(data))
        data = member.unused_data
    return b"".join(parts)


def _parsed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    number = lambda urn: int(found[1]) if urn and (found := re.match(r"<urn:page:(-?\d+)", urn)) else None
    for files in batches:
        for content in files["content"]:
            out = []
            for f, block in parse_archive(_unzipped(content)):
                get = f.get
                if get("warc-type") not in KINDS:
                    continue
                record = get("warc-segment-origin-id") or get("warc-record-id")
                out.append((
                    record, number(record), get("warc-type"),
                    int(get("warc-segment-number", 1)), int(get("warc-segment-total-length", 0)) or None,
                    number(get("warc-refers-to")), get("warc-payload-digest", "").removeprefix("sha256:") or None, block,
                ))
            frame = pd.DataFrame(out, columns=[c.split()[0] for c in RECORD.split(", ")])
            yield frame.astype({"id": "Int64", "total_length": "Int64", "refers_to": "Int64"})


def _decoded(blocks: pd.Series) -> pd.DataFrame:
    out = []
    for block in blocks:
        head, _, body = (block or b"").partition(b"\r\n\r\n")
        length = re.search(rb"(?i)content-length: *(\d+)", head)
        chunked = re.search(rb"(?i)transfer-encoding: *chunked", head)
        payload = None if block is None else unchunked(body) if chunked else body
        out.append((payload, int(length[1]) if length else None))
    return pd.DataFrame(out, columns=["payload", "stated_bytes"]).astype({"stated_bytes": "Int64"})


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """``id, type, refers_to, digest, payload, n_bytes, complete`` of each response and revisit."""
    records = spark.read.format("binaryFile").load(path).select("content").mapInPandas(_parsed, RECORD)
    whole = records.groupBy("record").agg(
        F.min("id").alias("id"),
        F.min_by("type", "segment").alias("type"),
        F.max("total_length").alias("total_length"),
        F.max("refers_to").alias("refers_to"),
        F.max("digest").alias("digest"),
        F.sort_array(F.collect_list(F.struct("segment", "block"))).alias("parts"),
    )
    block = F.expr("aggregate(parts, cast('' as binary), (a, p) -> concat(a, p.block))")
    in_order = F.col("parts.segment") == F.sequence(F.lit(1), F.size("parts"))
    length = F.coalesce("total_length", F.when(F.size("parts") == 1, F.octet_length("block")))
    joined = whole.withColumn("block", block).withColumn("in_order", in_order & (F.octet_length("block") == length))
    decoded = F.pandas_udf(_decoded, "payload binary, stated_bytes long")
    found = joined.withColumn("http", decoded(F.when(F.col("in_order"), F.col("block"))))
    revisit = F.col("type") == "revisit"
    payload = F.when(~revisit, F.col("http.payload"))
    hashed = F.coalesce(F.col("digest").rlike("^[0-9a-f]{64}$"), F.lit(False))
    intact = F.when(hashed, F.sha2(payload, 256) == F.col("digest")).otherwise(payload.isNotNull())
    return found.select(
        "id", "type", "refers_to", "digest", payload.alias("payload"),
        F.when(revisit, F.col("http.stated_bytes")).otherwise(F.octet_length(payload)).cast("long").alias("n_bytes"),
        F.coalesce(revisit | intact, F.lit(False)).alias("complete"),
    )


def run_web_archive(spark: SparkSession, root: str) -> DataFrame:
    path = run_dir(spark, "web-archive")
    write_archives(read_table(spark, root, "pages"), path, "page_id", "url", "html")
    return read_archives(spark, path).select(
        F.col("id").alias("page_id"),
        F.col("n_bytes").alias("payload_bytes"),
        F.when(F.col("complete"), F.col("digest")).alias("payload_digest"),
        F.col("type").alias("record_type"),
        "refers_to",
    )
