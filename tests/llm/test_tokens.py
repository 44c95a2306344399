"""Packing and token files against the tokenizers library itself."""

import random
import sys
import tempfile
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickpulse.llm import packing, token_files
from clickpulse.llm.storage import tokenizer_path
from clickpulse.llm.tokens import TextEncoder

TEXTS = ["", " ", "  ", "a  b", "a \n b", "\n\nA  b c", " lead", "trail ", "x\n\n y", "it's don't, I'll!", "é ́x",
         "Straße ÉTÉ été.%%% o&&& x??", "<|endoftext|> a", "a\x1c b", "tab\there  ", "a1b2 3.14 C++ don't&&&", "日本 語"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_remembered_words_give_the_library_s_ids(name):
    plain = Tokenizer.from_file(tokenizer_path(name))
    plain.encode_special_tokens = True
    words = "the of été, Straße!! x1 it's \n  THE".split(" ")
    texts = TEXTS + [" ".join(random.Random(seed).choices(words, k=30)) for seed in range(40)]
    encoder = TextEncoder(tokenizer_path(name), remembered=3)
    for _ in range(2):
        got = [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)]
        assert got == [plain.encode(text, add_special_tokens=False).ids for text in texts]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_new_words_are_encoded_together(name):
    plain = Tokenizer.from_file(tokenizer_path(name))
    plain.encode_special_tokens = True
    # Words made up for the test, each of which occurs once.
    rng = random.Random(5)
    words = sorted({"".join(rng.choices("abdeghiklmnorstuéß", k=9)) for _ in range(5000)})
    text, calls = " ".join(words), []
    encoder = TextEncoder(tokenizer_path(name))
    sys.setprofile(lambda frame, event, function: calls.append(event) if event in ("call", "c_call") else None)
    try:
        ids = list(encoder.encode([text]))
    finally:
        sys.setprofile(None)
    assert np.frombuffer(ids[0], "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids
    assert len(calls) < 4 * len(words)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_white_space_and_marks_in_any_order_give_the_library_s_ids(name):
    plain = Tokenizer.from_file(tokenizer_path(name))
    plain.encode_special_tokens = True
    rng = random.Random(6)
    signs = [*"aZéß", "the", " ", " ", " ", "\n", "\t", "\x1c", "\x85", "\u00a0", "\u2003", "\u3000", *"!.,'-*1", "本"]
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 12))) for _ in range(3000)]
    got = [np.frombuffer(ids, "<u4").tolist() for ids in TextEncoder(tokenizer_path(name)).encode(texts)]
    assert got == [plain.encode(text, add_special_tokens=False).ids for text in texts]


def test_only_long_documents_are_cut():
    assert packing.piece_bounds(3, 4) == [(0, 3)]
    assert packing.piece_bounds(8, 4) == [(0, 4), (4, 8)]
    assert packing.piece_bounds(9, 4) == [(0, 1), (1, 5), (5, 9)]


def test_combinations_use_every_piece_and_fill_well():
    rng = random.Random(1)
    for _ in range(200):
        lengths = {rng.randint(1, 12): rng.randint(1, 5) for _ in range(4)}
        used = dict.fromkeys(lengths, 0)
        for chosen, times in packing.full_combinations(lengths, 12):
            assert sum(length * n for length, n in chosen.items()) <= 12
            for length, n in chosen.items():
                used[length] += n * times
        assert used == lengths
    assert list(packing.full_combinations({7: 1, 5: 1, 3: 2, 2: 2}, 12)) == [({7: 1, 5: 1}, 1), ({3: 2, 2: 2}, 1)]


def test_pieces_lie_side_by_side_and_hold_the_documents(odd_docs, no_docs):
    file = tokenizer_path("byte_bpe_50k.json")
    rows = packing.pack_documents(odd_docs, file).toPandas()
    assert len(rows[rows["doc_id"] == 6]) == 2 and rows["doc_id"].isna().sum() == 2
    assert rows[rows["doc_id"].isin([2, 3])]["length"].tolist() == [1, 1]
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        ends = (sequence["offset"] + sequence["length"]).tolist()
        assert sequence["offset"].tolist() == [0, *ends[:-1]] and ends[-1] <= packing.SEQUENCE_LENGTH
    assert rows["sequence_id"].nunique() == -(-rows["length"].sum() // packing.SEQUENCE_LENGTH)
    assert packing.pack_documents(no_docs, file).count() == 0


def test_token_files_round_trip(spark, odd_docs, no_docs):
    file = tokenizer_path("word_bpe_49k.json")
    plain = Tokenizer.from_file(file)
    plain.encode_special_tokens = True
    folder = tempfile.mkdtemp(prefix="token-files-") + "/out"
    token_files.write_token_files(odd_docs, folder, file, sequence_length=64)
    got = token_files.read_token_files(spark, folder).orderBy("start").collect()
    texts = {(row["doc_id"], row["text"]) for row in odd_docs.collect()}
    ids = {i: plain.encode(text or "", add_special_tokens=False).ids + [2] for i, text in texts if i}
    assert [row["doc_id"] for row in got] == [None, None, 1, 2, 3, 4, 5, 6, 6]
    assert [row["start"] for row in got] == [sum(row["n_tokens"] for row in got[:n]) for n in range(len(got))]
    for row in got[2:]:
        assert row["ids_crc32"] == zlib.crc32(np.array(ids[row["doc_id"]], "<u4").tobytes())
    last = spark.read.parquet(f"{folder}/manifest").orderBy(F.desc("file_no")).first()
    reader = token_files.open_tokens(f"{last['file']}.arrow")
    values, mask = token_files.sequence(reader, -(-last["n_tokens"] // 64) - 1)
    assert len(values) == 64 and mask.sum() == last["n_tokens"] % 64 or 64
    empty = tempfile.mkdtemp(prefix="token-files-") + "/out"
    token_files.write_token_files(no_docs, empty, file)
    assert token_files.read_token_files(spark, empty).count() == 0


def test_hadoop_names_of_s3_are_understood(monkeypatch):
    asked = []
    monkeypatch.setattr(token_files.fs, "FileSystem", type("Asked", (), {"from_uri": staticmethod(asked.append)}))
    for name in ("s3a", "s3n", "s3"):
        token_files.filesystem_of(f"{name}://bucket/s3a://x")
    assert asked == ["s3://bucket/s3a://x"] * 3
