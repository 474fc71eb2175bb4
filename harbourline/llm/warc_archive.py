"""Content-addressed WARC archive.

The archive keeps two tables. ``payloads`` holds every distinct payload once,
under its SHA-256; ``headers`` holds the exact header of every record with the
digest of its payload. Joining them gives the original records back, byte for
byte. Reading checks that each stored payload still has its digest and fails if
it does not.

The first record of a payload is a ``response``, later ones are ``revisit``
records that refer to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

RECORD_END = b"\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(data: Column) -> Column:
    """SHA-1 in upper-case base32, 32 characters; 20 bits of the digest give four of them."""
    digits = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
    base32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    digest = F.sha1(data)
    pieces = [F.lpad(F.conv(F.substring(digest, 5 * k + 1, 5), 16, 32), 4, "0") for k in range(8)]
    return F.translate(F.concat(*pieces), digits, base32)


def _urn(record_id: Column, sha1: Column, repeat: Column) -> Column:
    """Name of a record: its id, payload and number, as ids may be null or come again."""
    return F.concat(F.lit("<urn:page:"), F.coalesce(record_id.cast("string"), F.lit("")), F.lit(":"), sha1, F.lit(":"), repeat.cast("string"), F.lit(">"))


def _header(record_type: Column, refers_to: Column) -> Column:
    """Header of one record; line ends within a url are escaped, fields without a value are left out.

    The date is the time of writing.
    """
    now = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    url = F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A")
    return F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), record_type,
        F.lit("\r\nWARC-Date: "), now, F.lit("\r\nWARC-Record-ID: "), _urn(F.col("record_id"), F.col("sha1"), F.col("repeat")),
        F.coalesce(F.concat(F.lit("\r\nWARC-Target-URI: "), url), F.lit("")),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("sha1"),
        F.when(record_type == "revisit", F.concat(
            F.lit("\r\nWARC-Profile: " + SAME_PAYLOAD + "\r\nWARC-Refers-To: "), _urn(refers_to, F.col("sha1"), F.lit(1)))).otherwise(""),
        F.lit("\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("payload_bytes").cast("string"), F.lit("\r\n\r\n"),
    )


def write_archive(records: DataFrame, path: str, min_revisit_bytes: int = 0) -> None:
    """Write ``records`` (``record_id, url, payload`` binary, null for none) as an archive at ``path``.

    Of records with equal payloads the one with the smallest id is the
    response; records without an id come last. Of repeated rows of one id, one
    counts as the first. Payloads below ``min_revisit_bytes`` are all responses.
    """
    spark = records.sparkSession
    rows = records.select("record_id", "url", F.coalesce("payload", F.lit(b"")).alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    # Each task sends a payload once at most, however many copies it has read.
    rows.groupBy("digest").agg(F.first("payload").alias("payload"), F.min("record_id").alias("first_id")) \
        .write.parquet(f"{path}/payloads")
    owners = spark.read.parquet(f"{path}/payloads").select("digest", "first_id")
    light = rows.select("record_id", "url", "digest", F.length("payload").cast("long").alias("payload_bytes"), base32_sha1(F.col("payload")).alias("sha1"))
    repeat = F.row_number().over(Window.partitionBy("record_id", "digest").orderBy("url"))
    joined = light.withColumn("repeat", repeat).join(owners, "digest")
    first = F.col("record_id").eqNullSafe(F.col("first_id")) & (F.col("repeat") == 1)
    kind = F.when(first | (F.col("payload_bytes") < min_revisit_bytes), "response").otherwise("revisit")
    joined.select("record_id", "digest", _header(kind, F.col("first_id")).alias("header")).write.parquet(f"{path}/headers")


def _stored_payloads(spark: SparkSession, path: str) -> DataFrame:
    """The payloads with their digests checked."""
    stored = spark.read.parquet(f"{path}/payloads")
    broken = F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest"))).cast("binary")
    return stored.withColumn("payload", F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload")).otherwise(broken))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The original records: ``record_id``, and ``record`` with header, payload and record end as bytes."""
    record = F.concat(F.encode("header", "utf-8"), F.col("payload"), F.lit(RECORD_END))
    return spark.read.parquet(f"{path}/headers").join(_stored_payloads(spark, path), "digest").select("record_id", record.alias("record"))


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """One row per record, from its header and its checked payload; the payloads themselves are not shuffled."""
    payloads = _stored_payloads(spark, path).select(
        "digest", F.length("payload").cast("long").alias("payload_bytes"), base32_sha1(F.col("payload")).alias("payload_digest"))
    return spark.read.parquet(f"{path}/headers").join(payloads, "digest").select(
        "record_id", "payload_bytes", "payload_digest",
        F.regexp_extract("header", "\r\nWARC-Type: ([a-z]+)\r\n", 1).alias("record_type"),
        F.nullif(F.regexp_extract("header", "\r\nWARC-Refers-To: <urn:page:(.*):[A-Z2-7]{32}:1>\r\n", 1), F.lit("")).alias("refers_to"),
    )
