"""Pieces, their places and decoded texts against the sentencepiece library itself."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor, sentencepiece_model_pb2

from clickpulse.llm import sentence_pieces
from clickpulse.llm.sentence_pieces import PieceEncoder
from clickpulse.llm.storage import tokenizer_path

CHARACTERS = ["a", "A", "the", "é", "é", "Å", "Å", "①", "ﬁ", "Ａ", " ", "  ", "　", " ", "\n", "\t", "▁", "日", "梦",
              "\U00010348", "<0xE6>", "</s>", "ﷺ", "½", "가", "가", "​", "\x00", "\x7f", "-", "'", "123", "̈"]


def texts(n=400):
    rng = random.Random(8)
    return ["", " ", "   ", "　", *CHARACTERS, *("".join(rng.choices(CHARACTERS, k=rng.randint(1, 25))) for _ in range(n))]


@pytest.fixture(params=["as it is", "nmt_nfkc", "nfkc_cf", "nmt_nfkc without extra spaces removed"])
def model_file(request, tmp_path):
    """The vocabulary with its own character map, or with one that changes much of the text."""
    if request.param == "as it is":
        return tokenizer_path("piece_bpe_32k.model")
    name, *keep_spaces = request.param.split(" ", 1)
    plain = SentencePieceProcessor(model_file=tokenizer_path("piece_bpe_32k.model"))
    model = sentencepiece_model_pb2.ModelProto.FromString(plain.serialized_model_proto())
    rules = SentencePieceNormalizer(rule_name=name).serialized_normalizer_spec()
    model.normalizer_spec.CopyFrom(sentencepiece_model_pb2.NormalizerSpec.FromString(rules))
    model.normalizer_spec.remove_extra_whitespaces = not keep_spaces
    path = tmp_path / "mapped.model"
    path.write_bytes(model.SerializeToString())
    return str(path)


def test_pieces_and_their_places_are_the_library_s(model_file):
    library, encoder = SentencePieceProcessor(model_file=model_file), PieceEncoder(model_file, remembered=50)
    for text in texts() * 2:
        expected = [(piece.id, piece.begin, piece.end) for piece in library.encode(text, return_type="proto").pieces]
        assert list(zip(*(column.tolist() for column in encoder.encode(text)))) == expected, repr(text)


def test_documents_round_trip(spark, odd_docs, no_docs):
    file = tokenizer_path("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=file)
    encoded = sentence_pieces.encode_texts(odd_docs, file)
    got = sorted((row["doc_id"] or 0, np.frombuffer(row["ids"], "<u4").tolist(), row["decoded"]) for row in encoded.collect())
    assert got == sorted((row["doc_id"] or 0, library.encode(row["text"] or "", add_bos=True, add_eos=True), row["text"] or "")
                         for row in odd_docs.collect())
    pieces = sentence_pieces.piece_rows(encoded.where("doc_id = 4")).orderBy("place").collect()
    text = odd_docs.where("doc_id = 4").first()["text"].encode()
    assert b"".join(text[row["start_byte"]:row["end_byte"]] for row in pieces) == text
    assert sentence_pieces.encode_texts(no_docs, file).count() == 0


def test_documents_of_a_folder(spark, odd):
    library = SentencePieceProcessor(model_file=tokenizer_path("piece_bpe_32k.model"))
    got = {row["doc_id"]: row[1:] for row in sentence_pieces.document_pieces(spark, odd).collect()}
    docs = spark.read.parquet(f"{odd}/documents.parquet").where(F.col("doc_id").isNotNull()).collect()
    for row in docs:
        ids = library.encode(row["text"] or "", add_bos=True, add_eos=True)
        assert got[row["doc_id"]] == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                                      hashlib.sha256(library.decode(ids).encode()).hexdigest())
