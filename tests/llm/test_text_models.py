"""Held-out accuracy of the trained classifiers, and round trips of the encoder."""

import os

import numpy as np
import pytest
import tiktoken

from netlens.llm import byte_bpe, jobs
from netlens.llm.labelled import is_held_out, training_sample
from netlens.llm.neighbour_quality import fit_neighbours, neighbour_scores
from netlens.llm.subword_toxicity import toxicity_scores, train_subwords

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def tables() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


def _held_out(spark, tables, label):
    docs, labels = (spark.read.parquet(f"{tables}/{t}.parquet") for t in ("documents", "labels"))
    rows = docs.join(labels.where(is_held_out("doc_id")), "doc_id").select("text", label).toPandas()
    return training_sample(docs, labels, label, 4000), rows["text"].tolist(), rows[label].to_numpy()


def test_quality_of_held_out_documents(spark, tables):
    sample, texts, truth = _held_out(spark, tables, "quality")
    scores = neighbour_scores(fit_neighbours(sample["text"].tolist(), sample["label"].tolist()), texts)
    assert ((scores >= 0.3) == truth).mean() > 0.97


def test_toxicity_of_held_out_documents(spark, tables):
    sample, texts, truth = _held_out(spark, tables, "toxic")
    scores = toxicity_scores(train_subwords(sample["text"].tolist(), sample["label"].tolist()), texts)
    found = scores >= 0.5
    assert truth[found].mean() > 0.85
    assert found[truth == 1].mean() > 0.85


def test_models_without_labels_still_score():
    assert neighbour_scores(fit_neighbours([], []), ["", "a b"]).tolist() == [0.5, 0.5]
    assert (toxicity_scores(train_subwords([], []), ["", "a b"]) < 0.5).all()


def test_encoding_equals_the_tokenizer_library():
    ranks = jobs.tokenizer_ranks()
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = np.random.default_rng(3)
    signs = list(" ''\n\t  stmdrvleLab09#.é中 ​")
    texts = ["".join(rng.choice(signs, rng.integers(0, 30))) for _ in range(5000)]
    texts += ["", " ", "a" * 3000, "ab " * 2000, "it's we'll they're I'D ''s", "<|endoftext|>"]
    bpe = byte_bpe.ByteBpe(ranks)
    for text, (ids, offsets) in zip(texts, bpe.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)
        assert bpe.decode(ids) == text.encode()
        assert len(offsets) == 0 if not text else offsets[0] == 0


def test_every_character_splits_as_in_the_tokenizer_library():
    ranks = jobs.tokenizer_ranks()
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    codes = [c for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    texts = ["".join(f"a{chr(c)}1" for c in codes[i : i + 512]) for i in range(0, len(codes), 512)]
    for text, (ids, _) in zip(texts, byte_bpe.ByteBpe(ranks).encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)


def test_encoding_of_odd_rows(spark):
    rows = [(1, None, "x"), (None, "a b", "y"), (2, "a b", "y"), (2, "a b", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    out = byte_bpe.encode_documents(docs, jobs.tokenizer_ranks()).collect()
    assert sorted((str(r.doc_id), r.n_tokens, bytes(r.decoded)) for r in out) == [
        ("1", 0, b""), ("2", 2, b"a b"), ("2", 2, b"a b"), ("None", 2, b"a b"),
    ]
    assert byte_bpe.encode_documents(docs.limit(0), jobs.tokenizer_ranks()).count() == 0
