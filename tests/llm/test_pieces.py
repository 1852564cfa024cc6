"""Encoding against the SentencePiece library with a public vocabulary; the texts are made up for the tests."""

import os
import random

import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2 as proto

from ledgerline.llm.pieces import PieceTable, decode_column, encode_column

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TEXTS = [
    "", " ", "   ", "a", " leading and trailing  ", "Hello wörld,  two\n\nlines\tand a tab", "日本語 and 😀 emoji\x00\x7f",
    "antidisestablishmentarianism " * 50, "x" * 3000, " " * 100, "1234567890 3.14159 <0x41> <s> </s> <unk>", "é" * 70 + " " + " ",
]


def random_texts():
    rng = random.Random(2)
    letters = "aeiou thrnsl  ABC.,é-ß\n"
    return ["".join(rng.choice(letters) for _ in range(rng.randrange(200))) for _ in range(300)]


@pytest.fixture(scope="module")
def unigram_path(tmp_path_factory):
    """The same pieces and scores declared as a unigram vocabulary."""
    model = proto.ModelProto.FromString(open(MODEL, "rb").read())
    model.trainer_spec.model_type = 1
    path = tmp_path_factory.mktemp("vocabulary") / "unigram.model"
    path.write_bytes(model.SerializeToString())
    return str(path)


def test_byte_pair_ids_equal_the_library(spark):
    table, library = PieceTable.load(MODEL), sentencepiece.SentencePieceProcessor(model_file=MODEL)
    for text in TEXTS + random_texts():
        assert table.encode(text).tolist() == library.encode(text)
        assert table.decode(table.encode(text)) == text


def test_unigram_paths_score_as_the_library(unigram_path):
    table, library = PieceTable.load(unigram_path), sentencepiece.SentencePieceProcessor(model_file=unigram_path)
    for text in [t for t in TEXTS if len(t) < 500] + random_texts():
        ours, theirs = table.encode(text).tolist(), library.encode(text)
        assert sum(map(library.get_score, ours)) == pytest.approx(sum(map(library.get_score, theirs)))
        assert table.decode(table.encode(text)) == text


def test_columns_round_trip(spark):
    table = PieceTable.load(MODEL)
    rows = [(i, t, None) for i, t in enumerate(TEXTS + [None])]
    texts = spark.createDataFrame(rows, "doc_id long, text string, pieces string").repartition(3)
    encoded = texts.select("doc_id", "text", encode_column(spark, table, "text").alias("ids"))
    got = encoded.select("text", "ids", decode_column(spark, table, "ids").alias("back")).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r.back == (r.text or "") and r.ids == table.encode(r.text or "").tolist()
    assert encoded.filter("doc_id < 0").count() == 0
