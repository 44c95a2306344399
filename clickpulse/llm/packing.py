"""Packing documents into training sequences of a fixed length.

Every document becomes its token ids and an end id.  Only documents longer than
a sequence are cut; their pieces fill whole sequences, but for the first.  The
pieces are then placed by minimum bin slack: each sequence takes the longest
piece left and the combination of other lengths that fills the rest best.

A piece matters to that choice by its length alone, so the choice needs no more
than the number of pieces of each length, at most one number per possible
length, however many documents there are.  One combination serves as many
sequences as the numbers allow.  Spark then deals the places out to the pieces.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpulse.llm.storage import shuffle_partitions, stored, tokenizer_path
from clickpulse.llm.tokens import text_encoder
from clickpulse.tables import read_table

SEQUENCE_LENGTH = 1024
END_ID = 2

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"

#: Pieces that leave the tokenizing worker at once.
PIECES_PER_STEP = 10_000


def token_pieces(docs: DataFrame, tokenizer_file: str, sequence_length: int = SEQUENCE_LENGTH,
                 end_id: int = END_ID) -> DataFrame:
    """``docs`` (doc_id, text) in pieces of at most ``sequence_length`` token ids.

    Returns doc_id, piece (from 0), start (ids of the document before the
    piece), length and ids_crc32 (of the piece's ids as unsigned little-endian
    32-bit integers).  A null or empty text is a document of its end id alone.
    Rows that repeat are documents of their own; other columns play no part.
    """
    end = int(end_id).to_bytes(4, "little")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = text_encoder(tokenizer_file)
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"], encoder.encode(batch["text"].tolist())):
                ids += end
                for piece, (start, stop) in enumerate(piece_bounds(len(ids) // 4, sequence_length)):
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(ids[4 * start:4 * stop])))
                if len(rows) >= PIECES_PER_STEP:
                    yield frame(rows)
                    rows = []
            yield frame(rows)

    def frame(rows: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"]).astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(cut, PIECES)


def piece_bounds(n_tokens: int, sequence_length: int) -> list[tuple[int, int]]:
    """Start and stop of a document's pieces; the first takes what full pieces leave over."""
    first = n_tokens % sequence_length or sequence_length
    stops = range(first, n_tokens + 1, sequence_length)
    return [(max(0, stop - sequence_length), stop) for stop in stops]


def pack(pieces: DataFrame, order_by: tuple[str, ...], sequence_length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Give each row of ``pieces`` a sequence_id and its offset in that sequence.

    ``length`` holds 1 to ``sequence_length`` tokens.  ``order_by`` names the
    columns that tell pieces apart; equal rows may swap places.  The rows must
    be cheap to read twice (a stored table).  No pieces give no rows.
    """
    lengths = {row["length"]: row["n"]
               for row in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    if any(not 0 < length <= sequence_length for length in lengths):
        raise ValueError(f"piece lengths must lie between 1 and {sequence_length}")
    slots = place_table(lengths, sequence_length)

    # Number the pieces of each length.  One length may hold a third of all
    # pieces, so each is numbered in parts, and the parts are counted first.
    part = F.pmod(F.xxhash64(*order_by), F.lit(shuffle_partitions(pieces)))
    parted = pieces.withColumn("_part", part)
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    first = (parted.groupBy("length", "_part").agg(F.count(F.lit(1)).alias("_n"))
             .select("length", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first")))
    within = F.row_number().over(Window.partitionBy("length", "_part").orderBy(*order_by)) - 1
    numbered = (parted.withColumn("_within", within).join(first, ["length", "_part"])
                .withColumn("_rank", F.col("_first") + F.col("_within")))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        found = np.searchsorted(slots["key"], length.to_numpy() * _KEY + rank.to_numpy(), side="right") - 1
        nth = rank.to_numpy() - (slots["key"][found] - length.to_numpy() * _KEY)
        each = slots["each"][found]
        return pd.DataFrame({"sequence_id": slots["sequence"][found] + nth // each,
                             "offset": slots["offset"][found] + nth % each * length.to_numpy()})

    return (numbered.withColumn("_place", place("length", "_rank"))
            .select(*pieces.columns, "_place.sequence_id", "_place.offset"))


#: Sorts places by length, then by rank within the length.
_KEY = 1 << 48


def place_table(lengths: dict[int, int], sequence_length: int) -> dict[str, np.ndarray]:
    """Where the pieces of each length go, as runs of ranks.

    A run starts at ``key`` (length and first rank), fills ``each`` pieces per
    sequence from ``offset`` on, and begins in ``sequence``.
    """
    runs, taken, sequence = [], dict.fromkeys(lengths, 0), 0
    for chosen, times in full_combinations(lengths, sequence_length):
        offset = 0
        for length, each in chosen.items():
            runs.append((length * _KEY + taken[length], each, sequence, offset))
            taken[length] += each * times
            offset += each * length
        sequence += times
    columns = np.array(sorted(runs), dtype=np.int64).reshape(-1, 4).T
    return dict(zip(("key", "each", "sequence", "offset"), columns))


def full_combinations(lengths: dict[int, int], capacity: int) -> Iterator[tuple[dict[int, int], int]]:
    """Combinations of lengths (pieces of each) and how many sequences take each of them."""
    left = {length: n for length, n in sorted(lengths.items(), reverse=True) if n}
    while left:
        longest = next(iter(left))
        chosen = fullest(left, longest, capacity)
        times = min(left[length] // n for length, n in chosen.items())
        for length, n in chosen.items():
            left[length] -= n * times
            if not left[length]:
                del left[length]
        yield chosen, times


def fullest(left: dict[int, int], longest: int, capacity: int) -> dict[int, int]:
    """The combination with ``longest`` in it that leaves the least room.

    Bit s of ``sums`` is set when the lengths seen so far can fill s tokens;
    taking a length again shifts the bits.  ``left`` runs from long to short,
    and walking back skips a length wherever the sum was possible without it,
    so that short pieces stay for later gaps.
    """
    room = capacity - longest
    sums, keep, steps = 1, (1 << room + 1) - 1, []
    for length, n in left.items():
        n = min(n - (length == longest), room // length)
        some = 1
        while n > 0 and not sums >> room & 1:
            some = min(some, n)  # 1, 2, 4, ... and the rest make up every number to n
            steps.append((length, some, sums))
            sums |= sums << length * some & keep
            n, some = n - some, some * 2
        if sums >> room & 1:
            break
    chosen, goal = {longest: 1}, sums.bit_length() - 1
    for length, some, without in reversed(steps):
        if not without >> goal & 1:
            chosen[length] = chosen.get(length, 0) + some
            goal -= length * some
    return chosen


def pack_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Where every piece of ``docs`` (doc_id, text) goes.

    One row per piece: doc_id, piece, start, length, ids_crc32 (of the piece's
    ids), sequence_id and offset.
    """
    return pack(stored(token_pieces(docs, tokenizer_file), "pieces"), ("doc_id", "piece", "ids_crc32"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack every document of a folder into sequences of 1,024 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"))
