"""Token counts against the tokenizer's own library, on texts made up for the tests."""

import os
import random

import numpy as np
import pytest
import sentencepiece

from quarry.llm import token_counts
from quarry.llm.pieces import MODEL_FILE

PARTS = ["a", "the", " the", " ", "  ", "\n", "\r\n", "\t", "▁", "é", "日本", "<s>", "</s>", "<0x0A>", "\0", "ab\0", "🙂", "　", "x" * 40, "1234", "ﬁ", "A-Z"]


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(8)
    return ["", " ", "\n", "word " * 30_000, "y" * 20_000] + ["".join(rnd.choices(PARTS, k=rnd.randint(1, 40))) for _ in range(3000)]


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


@pytest.fixture(scope="module")
def lengths(texts, model):
    return [len(ids) for ids in sentencepiece.SentencePieceProcessor(model_proto=model).encode(texts)]


def test_any_table_of_frequent_words_gives_the_library_s_counts(texts, model, lengths, monkeypatch):
    monkeypatch.setattr(token_counts, "CACHE_LIMIT", 50)
    counter = token_counts.TokenCounter(model)
    assert counter.apart
    for sample in ([], texts[:50], texts):
        assert counter.count(texts, counter.frequent_words(sample)).tolist() == lengths


def test_table_answers_only_for_words_it_holds(model):
    words = [b" a", b" a\0", b"a", b" " * 16, b" " * 17, b"\n"]
    table = token_counts.FrequentWords.of([(w, i + 1) for i, w in enumerate(words[:1] + words[3:5])])
    sizes = np.array([len(w) for w in words])
    found = table.look_up(np.frombuffer(b"".join(words), np.uint8), np.cumsum(sizes) - sizes, sizes)
    assert found.tolist() == [1, -1, -1, 2, -1, -1]


def test_every_row_gets_its_size(spark, texts, lengths):
    rows = [(i, t, "clash", True) for i, t in enumerate(texts)] + [(None, None, None, None), (3, texts[3], "again", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string, n_tokens boolean").repartition(3)
    found = token_counts.count_tokens(docs).select("row.doc_id", "row.row", "n_bytes", "n_tokens", "over_limit").collect()
    want = [(i, r, len((t or "").encode()), n, n > 4096) for (i, t, r, _), n in zip(rows, [*lengths, 0, lengths[3]])]
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, want))
    assert token_counts.count_tokens(docs.limit(0)).count() == 0
