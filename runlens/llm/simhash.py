"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

A fingerprint is cut into so few segments that, within the allowed distance,
at least one segment differs in at most one bit.  Every segment is indexed
once as it is and once per bit position with that bit deleted, so fingerprints
within the distance meet in an equality join; the whole fingerprints are then
compared.
"""

from __future__ import annotations

from itertools import islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.llm.components import connected_components
from runlens.session import scratch_path, ship_package, store_table

BITS = 64
SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42


def text_fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The text's SimHash as a signed 64-bit number; 0 for a text without words.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    A shorter text counts as one shingle.  A bit is set if more than half of the
    shingles' XXH64 hashes, repeats included, have it set.
    """
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    digest = xxhash.xxh64_digest
    runs = zip(*(islice(words, start, None) for start in range(shingle_words)))
    hashes = b"".join([digest(b" ".join(run), HASH_SEED) for run in runs])
    if not hashes:
        hashes = digest(b" ".join(words), HASH_SEED)
    count = len(hashes) // 8
    set_bits = np.zeros(BITS, np.int64)
    for start in range(0, count, 65536):
        block = np.frombuffer(hashes, np.uint8, min(65536, count - start) * 8, start * 8)
        set_bits += np.unpackbits(block).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    packed = np.packbits(set_bits * 2 > count)
    return int.from_bytes(packed.tobytes(), "big", signed=True)


def fingerprints(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """``text_fingerprint`` as a column expression."""
    @F.pandas_udf("long")
    def of_batch(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of_batch(text)


def _index_variants(max_bits: int) -> Column:
    """What the index keeps of a fingerprint: ``kept`` bits, and the ``deleted`` bit if any.

    Each segment has one variant without deletion and one for each of its bits.
    """
    segments = max_bits // 2 + 1
    bounds = [BITS * i // segments for i in range(segments + 1)]
    variants = []
    for low, high in zip(bounds, bounds[1:]):
        whole = ((1 << (high - low)) - 1) << low
        variants += [(whole, 0), *((whole & ~(1 << bit), 1 << bit) for bit in range(low, high))]
    return F.array(*(F.struct(F.lit(number).alias("variant"), F.lit(_signed(kept)).alias("kept"),
                              F.lit(_signed(deleted)).alias("deleted"))
                     for number, (kept, deleted) in enumerate(variants)))


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >= 1 << (BITS - 1) else value


def fingerprint_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``a``, ``b`` of different fingerprints that differ in at most ``max_bits`` bits.

    ``distinct`` has each fingerprint once in column ``fp``, so copies of a
    text, however many, take part as one row.  A pair can appear once for each
    segment that it shares.  The index has dozens of rows for each fingerprint,
    which Spark's size estimate leaves out, so the join is told to sort and merge:
    an index taken for small would be sent through the driver.
    """
    def side(name: str, bit_is_set: bool) -> DataFrame:
        # A deleted bit is clear on one side and set on the other, so equal segments
        # meet only in the variant without deletion.
        exploded = distinct.select(F.col("fp").alias(name), F.inline(_index_variants(max_bits)))
        bit = F.col(name).bitwiseAND(F.col("deleted"))
        return (exploded.where((F.col("deleted") == 0) | ((bit != 0) if bit_is_set else (bit == 0)))
                .select(name, "variant", "deleted", F.col(name).bitwiseAND(F.col("kept")).alias("bits")))

    return (side("a", False).join(side("b", True).drop("deleted").hint("merge"), ["variant", "bits"])
            .where((F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
                   & ((F.col("deleted") != 0) | (F.col("a") < F.col("b"))))
            .select("a", "b"))


def near_duplicate_groups(spark: SparkSession, documents: DataFrame, id_column: str = "doc_id",
                          text_column: str = "text", shingle_words: int = SHINGLE_WORDS,
                          max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hex digits)
    and ``component_id``, the smallest id in the group.  Null and empty texts
    have fingerprint zero and form a group with each other.  A null id stays in
    the result, but names a group only if the group has no other id (then null).
    Repeated rows are kept, each with the same group.  Other columns are not read.
    The joins are told to sort and merge: their sides have a row for each text,
    and compressed files make them look small enough to send through the driver.
    """
    ship_package(spark)
    marked = store_table(
        spark, documents.select(F.col(id_column).alias("doc_id"),
                                fingerprints(F.col(text_column), shingle_words).alias("fp")),
        scratch_path(spark, "fingerprints"))
    first_ids = marked.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    reached = connected_components(spark, fingerprint_links(first_ids.select("fp"), max_bits))
    classes = (first_ids.join(reached.hint("merge"), F.col("fp") == F.col("node"), "left")
               .select("fp", "first_id", F.coalesce("component", "fp").alias("class")))
    class_ids = classes.groupBy("class").agg(F.min("first_id").alias("component_id"))
    groups = classes.join(class_ids.hint("merge"), "class").select("fp", "component_id")
    return marked.join(groups.hint("merge"), "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, id_column: str = "doc_id",
                         text_column: str = "text", shingle_words: int = SHINGLE_WORDS,
                         max_bits: int = MAX_BITS) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.

    All columns are returned as they are.  Rows without an id are kept: nothing
    tells them apart.  Rows that repeat an id are the same document, and stay or
    go together.
    """
    groups = near_duplicate_groups(spark, documents, id_column, text_column, shingle_words, max_bits)
    later = groups.where("doc_id <> component_id").select(F.col("doc_id").alias(id_column)).distinct()
    return documents.join(later, id_column, "left_anti")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group the near-duplicates in the documents table."""
    return near_duplicate_groups(spark, spark.read.parquet(f"{tables_dir}/documents.parquet"))
