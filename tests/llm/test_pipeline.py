"""The corpus pipeline from a documents table to token ids, on texts made up for the test."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_rows(labelled):
    rnd = random.Random(12)
    words = {"aa": ["kala", "mora", "tipi", "luna", "sopa"], "bb": ["strik", "drang", "wolf", "kwart", "schelm"]}
    rows = []
    for i in range(120):
        lang = rnd.choice(["aa", "bb"])
        text = " ".join(rnd.choice(words[lang]) + str(rnd.randint(0, 99)) for _ in range(40))
        rows.append((i, text, lang if labelled else None, rnd.choice(["x", "y", None]), len(text)))
    near_copy = rows[3][1].replace(" ", "\n", 1) + " more"
    return rows + [(200, rows[7][1], rows[7][2], "x", 1), (201, near_copy, rows[3][2], "y", 1), (202, None, None, None, None), (203, "12 !?", None, "x", 5)]


@pytest.mark.parametrize("labelled", [True, False])
def test_clean_documents_reach_the_end_once(spark, tmp_path, labelled):
    spark.createDataFrame(made_up_rows(labelled), SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in found) == list(range(120))
    assert all(r.n_tokens == len(r.token_ids) > 0 and r.decoded for r in found)


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
