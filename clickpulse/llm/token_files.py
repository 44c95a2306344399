"""Token ids in Arrow files that training jobs can map into memory.

All documents follow each other in ascending id order, each closed by an end
id, and are cut into sequences of one fixed length.  A file holds record batches
of two fixed-size-list columns, ``ids`` and ``mask``; a mask is false where the
last sequence of a file is padded.  Every sequence has the same size, so number
k of a mapped file is a slice of one buffer and is read without a copy.

Beside each file lies a second one that says where its documents start, and the
folder's ``manifest`` table lists the files that count: a task that ran twice
leaves a file behind that the manifest doesn't name.
"""

from __future__ import annotations

import itertools
import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm.storage import shuffle_partitions, tokenizer_path
from clickpulse.llm.tokens import text_encoder
from clickpulse.session import work_path
from clickpulse.tables import read_table

SEQUENCE_LENGTH = 2048
SEQUENCES_PER_BATCH = 256
END_ID = 2

MANIFEST = "file_no int, file string, n_documents long, n_tokens long"
DOCUMENTS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str,
                      sequence_length: int = SEQUENCE_LENGTH, end_id: int = END_ID) -> None:
    """Write ``docs`` (doc_id, text) to token files in the shared ``folder``.

    Null texts count as empty and give their end id alone.  Documents without
    an id come first, and repeated rows are written each time.  Ids take two
    bytes where the vocabulary allows it, else four.  An empty table gives a
    manifest without rows.
    """
    filesystem_of(folder)[0].create_dir(filesystem_of(folder)[1], recursive=True)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = text_encoder(tokenizer_file)
        kind = np.dtype("<u2" if encoder.vocabulary_size <= 1 << 16 else "<u4")
        end = np.array([end_id], dtype=kind)
        file = f"{folder}/{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}"
        first = next((batch for batch in batches if len(batch)), None)
        if first is None:
            return
        with SequenceWriter(f"{file}.arrow", sequence_length, kind) as sequences, \
                table_writer(f"{file}.documents.arrow", DOCUMENTS) as documents:
            start = n_documents = 0
            for batch in itertools.chain([first], batches):
                ids = [np.append(np.frombuffer(packed, "<u4").astype(kind), end)
                       for packed in encoder.encode(batch["text"].tolist())]
                sizes = np.array([len(one) for one in ids], dtype=np.int64)
                if not len(sizes):
                    continue
                starts = start + np.cumsum(sizes) - sizes
                documents.write_batch(pa.record_batch(
                    [pa.array(batch["doc_id"], pa.int64(), from_pandas=True), pa.array(starts), pa.array(sizes)],
                    schema=DOCUMENTS))
                sequences.write(np.concatenate(ids))
                start += int(sizes.sum())
                n_documents += len(sizes)
        yield pd.DataFrame([(TaskContext.get().partitionId(), file, n_documents, start)],
                           columns=["file_no", "file", "n_documents", "n_tokens"])

    (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
     .repartitionByRange(shuffle_partitions(docs), "doc_id").sortWithinPartitions("doc_id")
     .mapInPandas(write, MANIFEST).write.parquet(f"{folder}/manifest"))


class SequenceWriter:
    """Cuts a stream of ids into equal sequences and writes them in batches."""

    def __init__(self, path: str, length: int, kind: np.dtype):
        self._length = length
        self._kind = kind
        self._rest = np.empty(0, dtype=kind)
        self._schema = pa.schema([("ids", pa.list_(pa.from_numpy_dtype(kind), length)),
                                  ("mask", pa.list_(pa.bool_(), length))])
        self._writer = table_writer(path, self._schema)

    def __enter__(self) -> SequenceWriter:
        self._writer.__enter__()
        return self

    def __exit__(self, *error) -> None:
        if error[0] is None and len(self._rest):
            padded = np.zeros(-(-len(self._rest) // self._length) * self._length, dtype=self._kind)
            padded[:len(self._rest)] = self._rest
            self._batch(padded, len(self._rest))
        self._writer.__exit__(*error)

    def write(self, ids: np.ndarray) -> None:
        ids = np.concatenate([self._rest, ids])
        step = self._length * SEQUENCES_PER_BATCH
        whole = len(ids) // step * step
        for start in range(0, whole, step):
            self._batch(ids[start:start + step], step)
        self._rest = ids[whole:]

    def _batch(self, ids: np.ndarray, filled: int) -> None:
        columns = [pa.FixedSizeListArray.from_arrays(pa.array(values), self._length)
                   for values in (ids, np.arange(len(ids)) < filled)]
        self._writer.write_batch(pa.record_batch(columns, schema=self._schema))


def table_writer(path: str, schema: pa.Schema) -> pa.RecordBatchFileWriter:
    """An Arrow file writer that closes its file when the ``with`` block ends."""
    filesystem, inner = filesystem_of(path)
    return _ClosingWriter(filesystem.open_output_stream(inner), schema)


class _ClosingWriter(pa.RecordBatchFileWriter):
    def __init__(self, sink, schema):
        super().__init__(sink, schema)
        self._sink = sink

    def __exit__(self, *error):
        super().__exit__(*error)
        self._sink.close()


def filesystem_of(path: str) -> tuple[fs.FileSystem, str]:
    """Arrow's file system for a path or URI, and the path in it; Hadoop's names for S3 are Arrow's ``s3``."""
    path = re.sub("^s3[an]://", "s3://", path)
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


def open_tokens(path: str) -> pa.RecordBatchFileReader:
    """A token file's batches: mapped into memory where the file system is a local or mounted one."""
    filesystem, inner = filesystem_of(path)
    if isinstance(filesystem, fs.LocalFileSystem):
        return pa.ipc.open_file(pa.memory_map(inner))
    return pa.ipc.open_file(filesystem.open_input_file(inner))


def sequence(reader: pa.RecordBatchFileReader, number: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and mask of one sequence; the ids are a view of the file's own memory."""
    batch = reader.get_batch(number // SEQUENCES_PER_BATCH)
    at = number % SEQUENCES_PER_BATCH
    return batch["ids"][at].values.to_numpy(), batch["mask"][at].values.to_numpy(zero_copy_only=False)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's documents back: doc_id, start (ids of all documents before it), n_tokens, ids_crc32.

    ``ids_crc32`` is taken over the ids as little-endian unsigned 32-bit
    integers, whatever their size in the file.
    """
    manifest = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")
    sizes = manifest.select("file_no", "n_tokens").orderBy("file_no").collect()  # one row per file
    starts = dict(zip((row["file_no"] for row in sizes),
                      itertools.accumulate((row["n_tokens"] for row in sizes), initial=0)))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for file_no, file in ((no, name) for batch in batches for no, name in zip(batch["file_no"], batch["file"])):
            tokens = TokenStream(open_tokens(f"{file}.arrow"))
            documents = open_tokens(f"{file}.documents.arrow")
            for number in range(documents.num_record_batches):
                part = documents.get_batch(number).to_pandas()
                part["ids_crc32"] = [tokens.crc32(size) for size in part["n_tokens"]]
                part["start"] += starts[file_no]
                yield part.astype({"doc_id": "Int64"})

    return (manifest.repartition(max(1, len(sizes)), "file_no")
            .mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))


class TokenStream:
    """Walks through the ids of a token file, holding one batch at a time."""

    def __init__(self, reader: pa.RecordBatchFileReader):
        self._reader = reader
        self._number = 0
        self._ids = np.empty(0, dtype=np.uint16)

    def crc32(self, size: int) -> int:
        """Checksum of the next ``size`` ids."""
        value = 0
        while size:
            if not len(self._ids):
                self._ids = self._reader.get_batch(self._number)["ids"].flatten().to_numpy()
                self._number += 1
            value = zlib.crc32(self._ids[:size].astype("<u4").tobytes(), value)
            size, self._ids = max(0, size - len(self._ids)), self._ids[size:]
        return value


def token_file_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document of a folder to token files and report what the files hold."""
    target = work_path(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), target, tokenizer_path("word_bpe_49k.json"))
    return read_token_files(spark, target)
