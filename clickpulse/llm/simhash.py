"""Near-duplicate texts by SimHash fingerprints that differ in few bits.

Fingerprints within ``radius`` bits of each other meet half-way: each emits all
its variants within half the radius, and those that share a variant are linked.
Every link found so is a true one, since both ends lie within half the radius
of the variant, and a bucket links its members through one of them instead of
in pairs.

An odd radius leaves one bit over, which one side has to cover. Two steps keep
that affordable. First a sieve: with a quarter of the bits left out, wherever a
differing bit lies, the rest differs by an even number and meets half-way;
fingerprints that meet none there have no neighbour. The few that remain then
emit the variants one bit further out as well, and link to those nearer by.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpulse.llm.components import connected_components
from clickpulse.llm.storage import shuffle_partitions, stored
from clickpulse.tables import read_table

SHINGLE_WORDS = 3
RADIUS = 3
SEED = 42
#: Hashes whose bits are counted at once; bounds the memory of very long texts.
HASHES_PER_STEP = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles: a bit is set if over half of the shingles' XXH64 hashes have it.

    Words are parted by ASCII white space, and A-Z count as a-z. A text of fewer
    words than a shingle is one shingle; one without words, or null, has
    fingerprint 0.
    """
    from xxhash import xxh64_intdigest
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    last = max(1, len(words) - shingle_words + 1)
    set_in = np.zeros(64, dtype=np.int64)
    for start in range(0, last, HASHES_PER_STEP):
        hashes = np.array([xxh64_intdigest(b" ".join(words[i:i + shingle_words]), SEED)
                           for i in range(start, min(last, start + HASHES_PER_STEP))], dtype=">u8")
        set_in += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_in > last).tobytes(), "big")


def with_fingerprint(docs: DataFrame, name: str, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with the fingerprint of each row's text, as a signed 64-bit integer, in the new column ``name``."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(text, shingle_words) for text in texts], dtype=np.uint64)
                         .astype(np.int64))

    return docs.withColumn(name, of("text"))


def flips(size: int, bits: range) -> list[int]:
    """All numbers with exactly ``size`` of the given bits set."""
    return [sum(1 << bit for bit in chosen) for chosen in combinations(bits, size)]


def near_flips(radius: int, bits: list[range]) -> list[int]:
    """All numbers with up to half of ``radius`` of the given bits set."""
    every = list(chain(*bits))
    return [flip for size in range(radius // 2 + 1) for flip in flips(size, every)]


def emit_variants(prints: DataFrame, flip: list[int], keep: list[int], far: list[bool]) -> DataFrame:
    """One row per fingerprint and variant: ``variant``, ``print`` and whether the variant lies further out."""
    flip, keep = np.array(flip, dtype=np.uint64).view(np.int64), np.array(keep, dtype=np.uint64).view(np.int64)
    far = np.array(far)

    def emit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                found = batch["print"].to_numpy()[start:start + 500, None]
                yield pd.DataFrame({"variant": ((found & keep) ^ flip).ravel(), "print": np.repeat(found, len(flip)),
                                    "far": np.tile(far, len(found))})

    # A few narrow partitions become very many rows here.
    return prints.select("print").repartition(shuffle_partitions(prints), "print").mapInPandas(emit, "variant long, print long, far boolean")


def print_links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (a, b) that join all fingerprints of ``prints`` (print, distinct) within ``radius`` bits.

    Not every near pair is returned, but each is joined by a path of links.
    """
    near = near_flips(radius, [range(64)])
    flip, far = list(near), [False] * len(near)
    if radius % 2:
        prints = stored(with_company(prints, radius), "sieved")
        # Of an odd number of differing bits, more than half lie in one half of the word.
        further = [one for half in (range(32), range(32, 64)) for one in flips(radius // 2 + 1, half)]
        flip, far = flip + further, far + [True] * len(further)
    met = emit_variants(prints, flip, [(1 << 64) - 1] * len(flip), far)
    # A bucket holds at most as many fingerprints as a fingerprint has variants.
    centre = F.min(F.when(~F.col("far"), F.col("print"))).over(Window.partitionBy("variant"))
    return (met.withColumn("centre", centre).where("centre <> print").select(
        F.col("print").alias("a"), F.col("centre").alias("b")).distinct()
        .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius))


def with_company(prints: DataFrame, radius: int) -> DataFrame:
    """The fingerprints that meet another one when a quarter of the bits is left out."""
    flip, keep = [], []
    for quarter in range(4):
        rest = [range(16 * other, 16 * other + 16) for other in range(4) if other != quarter]
        own = near_flips(radius, rest)
        flip += own
        keep += [((1 << 64) - 1) ^ (0xFFFF << 16 * quarter)] * len(own)
    met = emit_variants(prints, flip, keep, [False] * len(flip)).select("variant", "print")
    bucket = Window.partitionBy("variant").orderBy("print")
    alone = F.lag("print").over(bucket).isNull() & F.lead("print").over(bucket).isNull()
    return met.withColumn("alone", alone).where("not alone").select("print").distinct()


def near_duplicate_groups(docs: DataFrame, radius: int = RADIUS, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``print`` and ``component`` (smallest doc_id of the group) of each row of ``docs`` (doc_id, text).

    Documents whose fingerprints differ in at most ``radius`` bits are linked,
    texts without words among themselves too, and groups are what links can
    reach. Repeated rows stay; a null doc_id is never a group's smallest unless
    it has no other.
    """
    marked = stored(with_fingerprint(docs.select("doc_id", "text"), "print", shingle_words).select("doc_id", "print"),
                    "fingerprints")
    prints = marked.groupBy("print").agg(F.min("doc_id").alias("first"))
    joined = connected_components(print_links(prints, radius))
    group = joined.select(F.col("node").alias("print"), "component")
    grouped = prints.join(group, "print", "left").withColumn("component", F.coalesce("component", "print"))
    smallest = grouped.groupBy("component").agg(F.min("first").alias("smallest"))
    named = grouped.join(smallest, "component").select("print", F.col("smallest").alias("component"))
    return marked.join(named, "print").select("doc_id", "print", "component")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents of a folder: doc_id, fingerprint (16 hex digits) and component_id."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                         F.col("component").alias("component_id"))
