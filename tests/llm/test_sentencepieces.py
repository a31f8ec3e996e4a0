import random

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tagpulse.llm.sentencepieces import Encoder, default_model, encode


@pytest.fixture(scope="module")
def encoder():
    return Encoder(default_model())


def test_equals_the_library_on_random_texts(encoder):
    pick = random.Random(11)
    pieces = list(encoder.ids)
    others = ["  ", "\n", "\t", "é", "漢", "\U0001f600", "\x00", "<s>", "</s>", "<0x41>", "▁", "aaaa", "=-=-"]
    for _ in range(4000):
        value = "".join(pick.choice(pieces if pick.random() < 0.7 else others) for _ in range(pick.randint(0, 25)))
        assert encoder(value) == encoder.library.encode(value, add_eos=True), repr(value)


def test_plain_merging_gives_the_same(encoder):
    for word in ("▁international", "▁aaaaaaaaaaaaa", "ththeheerer", "▁▁▁▁x"):
        assert [encoder.pieces[i] for i in encoder._word(word)] == encoder.merge(word)


def test_one_endless_word(encoder):
    for value in ("ab" * 60_000, "a" * 100_001, " " * 50_000):
        assert encoder(value) == encoder.library.encode(value, add_eos=True)


def test_every_document_comes_back(spark, documents, odd_texts):
    library = SentencePieceProcessor(model_file=default_model())
    found = {r["doc_id"]: r for r in encode(documents(odd_texts)).collect()}
    assert len(found) == len(odd_texts)
    for i, value in enumerate(odd_texts, 1):
        assert found[i]["ids"] == library.encode(value or "", add_eos=True)
        assert found[i]["decoded"] == library.decode(found[i]["ids"]) == (value or "")
    assert encode(documents([])).count() == 0


def test_clashing_names(spark):
    df = spark.createDataFrame([("t", 5)], "decoded string, ids int")
    assert encode(df.withColumn("again", F.col("ids")), id_col="again", text_col="decoded").first()["decoded"] == "t"
