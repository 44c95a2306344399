"""SentencePiece ids of whole texts, with the bytes of the text that every piece stands for, and back.

A text is normalised first: wherever the model's compiled character map knows
what stands there, the longest source it knows gives way to its replacement.
For every byte of the normalised text the normaliser keeps the place in the
source it came from. The pieces found in the normalised text are projected back
through these places, so they mark the original bytes however much the map changed.

Where no piece of a model runs from a visible character into a space, a text can
be cut into space-led words without changing its pieces, and the pieces of words
are remembered.
"""

from __future__ import annotations

import re
import struct
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm.storage import tokenizer_path, worker_state
from clickpulse.tables import read_table

#: Words remembered per worker process, and the longest that is.
REMEMBERED_WORDS = 200_000
LONGEST_REMEMBERED = 48
#: Bytes of text whose pieces leave a worker at once.
BYTES_PER_STEP = 4_000_000

SPACE = "▁"
NORMAL, USER_DEFINED, BYTE = 1, 4, 6

ENCODED = "doc_id long, ids binary, starts binary, ends binary, decoded string"


class CharacterMap:
    """A model's compiled character map: a double-array trie of sources, and their replacements.

    The blob holds the trie's size, its cells and the replacements, each ended by
    a zero byte. A cell has a label in its low byte, the way to its children in
    the upper bits and a mark if a source ends there.
    """

    def __init__(self, blob: bytes):
        size = int.from_bytes(blob[:4], "little")
        self._cells = array("I", blob[4:4 + size])
        self._replacements = blob[4 + size:]
        ascii_starts = [chr(a) for a in range(1, 128) if a != 32 and not self._begins_ascii(a)]
        #: Characters that stay as they are, up to the last one before something that may join it.
        self.unchanged = re.compile(f"[{re.escape(''.join(ascii_starts))}]+(?=[\\x00-\\x7f]|\\Z)" if ascii_starts else r"(?!)")

    def _children(self, node: int) -> int:
        cell = self._cells[node]
        return node ^ (cell >> 10) << ((cell & 1 << 9) >> 6)

    def _step(self, children: int, byte: int) -> int | None:
        node = children ^ byte
        return node if node < len(self._cells) and self._cells[node] & (1 << 31 | 0xFF) == byte else None

    def _begins_ascii(self, byte: int) -> bool:
        """Whether the map changes this character, or it together with an ASCII character behind it."""
        if not self._cells:
            return False
        node = self._step(self._children(0), byte)
        return node is not None and (bool(self._cells[node] >> 8 & 1) or any(
            self._step(self._children(node), other) is not None for other in range(1, 128)))

    def longest(self, source: bytes, at: int) -> tuple[int, bytes] | None:
        """Length of the longest known source at a place, and what replaces it."""
        found = None
        children = self._children(0) if self._cells else 0
        for end in range(at, len(source) if self._cells else at):
            node = self._step(children, source[end])
            if node is None:
                break
            children = self._children(node)
            if self._cells[node] >> 8 & 1:
                start = self._cells[children] & (1 << 31) - 1
                found = end + 1 - at, self._replacements[start:self._replacements.index(b"\0", start)]
        return found


class PieceEncoder:
    """Encodes and decodes texts with a SentencePiece model file."""

    def __init__(self, path: str, remembered: int = REMEMBERED_WORDS):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2
        self.processor = SentencePieceProcessor(model_file=path)
        model = sentencepiece_model_pb2.ModelProto.FromString(self.processor.serialized_model_proto())
        if model.trainer_spec.treat_whitespace_as_suffix or any(piece.type == USER_DEFINED for piece in model.pieces):
            raise ValueError(f"{path}: spaces behind words and user-defined pieces are not supported")
        self._rules = sentencepiece_model_pb2.NormalizerSpec()
        self._rules.CopyFrom(model.normalizer_spec)
        if not self._rules.escape_whitespaces:
            raise ValueError(f"{path}: pieces must write spaces as {SPACE}")
        charsmap = self._rules.precompiled_charsmap
        self._map = CharacterMap(charsmap) if charsmap else None
        self._byte = {piece.piece: (number, int(piece.piece[1:-1], 16)) for number, piece in enumerate(model.pieces) if piece.type == BYTE}
        normal = {piece.piece: number for number, piece in enumerate(model.pieces) if piece.type == NORMAL}
        self._packed = {piece: struct.pack("<II", number, len(piece.encode("utf-8"))) for piece, number in normal.items()}
        crossing = any(SPACE in piece.lstrip(SPACE) for piece in normal)
        self._words = re.compile("(?s:.+)" if crossing else f"{SPACE}*[^{SPACE}]+|{SPACE}+")

        # The same pieces without a normaliser, for text that has been normalised.
        plain = sentencepiece_model_pb2.NormalizerSpec(
            name="identity", add_dummy_prefix=False, remove_extra_whitespaces=False, escape_whitespaces=False)
        model.normalizer_spec.CopyFrom(plain)
        self._pieces = SentencePieceProcessor(model_proto=model.SerializeToString())
        self._unknown = self.processor.unk_id()
        self._remembered = remembered
        self._known: dict[str, bytes] = {}  # id and normalised bytes of each piece, by word

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text, and the source byte that each of its bytes, and its end, came from."""
        source = text.encode("utf-8")
        target, origin = self._replaced(text, source) if self._map else (source, np.arange(len(source) + 1))
        letters = np.frombuffer(target, dtype=np.uint8)
        space = letters == 32
        if self._rules.remove_extra_whitespaces:
            kept = np.flatnonzero(~(space & np.append(True, space[:-1])))  # the first space of a run stays, but for the text's first
            target = letters[kept].tobytes()
            while target.endswith((b" ", SPACE.encode())):
                target = target[:-1] if target.endswith(b" ") else target.removesuffix(SPACE.encode())
            last = kept[len(target)] if len(target) < len(kept) else len(letters)
            kept = kept[:len(target)]
            space, origin = space[kept], np.append(origin[kept], origin[last])
        if not text or not target and self._rules.remove_extra_whitespaces:
            return "", origin[-1:]
        prefix = self._rules.add_dummy_prefix
        origin = np.repeat(origin, np.append(np.where(space, len(SPACE.encode()), 1), 1))
        if prefix:
            origin = np.append(np.full(len(SPACE.encode()), self._first_visible(source)), origin)
        return SPACE * prefix + target.decode("utf-8").replace(" ", SPACE), origin

    def _first_visible(self, source: bytes) -> int:
        """Where the text begins: behind its leading spaces, if these are removed."""
        at = 0
        while self._rules.remove_extra_whitespaces:
            size, target = self._map and self._map.longest(source, at) or (1, source[at:at + 1])
            if target != b" ":
                break
            at += size
        return at

    def _replaced(self, text: str, source: bytes) -> tuple[bytes, np.ndarray]:
        """The text after the character map, and where each byte of it, and its end, came from."""
        parts, places, at, byte = [], [], 0, 0
        while at < len(text):
            same = self._map.unchanged.match(text, at)
            if same:
                size = same.end() - at
                parts.append(source[byte:byte + size])
                places.append(np.arange(byte, byte + size))
                at, byte = same.end(), byte + size
                continue
            size, target = self._map.longest(source, byte) or (len(text[at].encode("utf-8")), None)
            taken = source[byte:byte + size]
            parts.append(taken if target is None else target)
            places.append(np.full(len(parts[-1]), byte))
            at, byte = at + len(taken.decode("utf-8")), byte + size
        return b"".join(parts), np.append(np.concatenate(places) if places else np.empty(0, dtype=int), len(source))

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of a text's pieces, and where each begins and ends in its UTF-8 bytes; null counts as empty.

        A character that is spelled in byte pieces belongs to the last of them.
        """
        normal, origin = self.normalise(text or "")
        words = self._words.findall(normal)
        found = list(map(self._known.get, words))
        if None in found:
            fresh = self._encode_words(list({word for word, known in zip(words, found) if known is None}))
            found = [fresh[word] if known is None else known for word, known in zip(words, found)]
        ids, sizes = np.frombuffer(b"".join(found), dtype="<u4").reshape(-1, 2).T
        ends = np.cumsum(sizes)
        return ids, origin[ends - sizes], origin[ends]

    def _encode_words(self, words: list[str]) -> dict[str, bytes]:
        fresh = {}
        for word, pieces in zip(words, self._pieces.encode(words, out_type=str, num_threads=1)):
            packed = list(map(self._packed.get, pieces))
            if None in packed:
                packed = self._pack_rare(pieces)
            fresh[word] = b"".join(packed)
        if len(self._known) < self._remembered:
            self._known.update((word, pieces) for word, pieces in fresh.items() if len(word) <= LONGEST_REMEMBERED)
        return fresh

    def _pack_rare(self, pieces: list[str]) -> Iterator[bytes]:
        """Ids and sizes where some pieces are single bytes of a character, or unknown."""
        left = size = 0
        for piece in pieces:
            if piece in self._byte:
                number, first = self._byte[piece]
                if not left:  # how many bytes a character has follows from the first of them
                    left = size = 1 if first < 0x80 else 2 if first < 0xe0 else 3 if first < 0xf0 else 4
                left -= 1
                yield struct.pack("<II", number, 0 if left else size)
            else:
                yield self._packed.get(piece) or struct.pack("<II", self._unknown, len(piece.encode("utf-8")))


def piece_encoder(path: str) -> PieceEncoder:
    """The encoder of this worker process for a model file."""
    encoders = worker_state().setdefault("piece_encoders", {})
    if path not in encoders:
        encoders[path] = PieceEncoder(path)
    return encoders[path]


def encode_texts(docs: DataFrame, model_file: str) -> DataFrame:
    """Every text of ``docs`` (doc_id, text) as the library encodes it, between a begin and an end id.

    Returns doc_id; ``ids``, and the ``starts`` and ``ends`` of the pieces in the
    text's UTF-8 bytes, each as packed little-endian unsigned 32-bit integers;
    and ``decoded``, the text that the ids give back. Null and empty texts have
    the begin and end ids alone. Repeated rows and rows without a doc_id are
    encoded like others; other columns play no part.
    """
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = piece_encoder(model_file)
        begin, end = encoder.processor.bos_id(), encoder.processor.eos_id()
        for batch in batches:
            rows, size = [], 0
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids, starts, ends = encoder.encode(text)
                last = len((text or "").encode("utf-8"))
                ids, starts, ends = (np.concatenate(([first], middle, [final])).astype("<u4") for first, middle, final in
                                     ((begin, ids, end), (0, starts, last), (0, ends, last)))
                rows.append((doc_id, ids.tobytes(), starts.tobytes(), ends.tobytes(), encoder.processor.decode(ids.tolist())))
                size += last
                if size >= BYTES_PER_STEP:
                    yield frame(rows)
                    rows, size = [], 0
            yield frame(rows)

    def frame(rows: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=["doc_id", "ids", "starts", "ends", "decoded"]).astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(encode, ENCODED)


def piece_rows(encoded: DataFrame) -> DataFrame:
    """One row per piece of :func:`encode_texts`: doc_id, place (from 0), id, start_byte and end_byte."""
    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                ids, starts, ends = (np.frombuffer(packed, dtype="<u4").astype(np.int64) for packed in row[1:])
                yield pd.DataFrame({"doc_id": pd.array([row[0]] * len(ids), dtype="Int64"), "place": np.arange(len(ids)),
                                    "id": ids, "start_byte": starts, "end_byte": ends})

    return encoded.select("doc_id", "ids", "starts", "ends").mapInPandas(
        unpack, "doc_id long, place int, id int, start_byte long, end_byte long")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a folder encoded and decoded again.

    doc_id, n_tokens (begin and end ids included) and the SHA-256 of the ids and
    of the decoded text.
    """
    encoded = encode_texts(read_table(spark, folder, "documents"), tokenizer_path("piece_bpe_32k.model"))
    return encoded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))
