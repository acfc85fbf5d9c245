"""The filter audit against a plain walk through every order of the filters."""

import itertools
import random
import re
from collections import Counter

import pytest

from quarry.llm.filter_audit import COUNTS, audit_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_rows():
    """Texts invented for the test: long and short, repetitive, shouting, with marks, copied and missing."""
    rnd = random.Random(3)
    texts = [None, "", "Über ß  word word", "A" * 50]
    for _ in range(60):
        words = [rnd.choice("abcdefgh") + str(rnd.randint(0, rnd.choice([30, 900]))) for _ in range(rnd.choice([20, 199, 200, 400]))]
        texts.append(rnd.choice(["", "#", "LOUD " * 30]) + rnd.choice([" ", "\n\t", "\x0b"]).join(words))
    texts += rnd.choices(texts, k=60)
    rows = [(i, t, rnd.choice(["hot", "hot", "b", "", None]), "clash", 7) for i, t in enumerate(texts)]
    return rows + [rows[5], rows[70], (None, texts[6], "b", None, None)]


def expected(rows, labels):
    first = {}
    for doc, text, *_ in rows:
        if doc is not None:
            first[text or ""] = min(doc, first.get(text or "", doc))
    good = {d for d, q, _ in labels if q == 1 and d is not None}
    toxic = {d for d, _, t in labels if t == 1 and d is not None}
    parts = {}
    for doc, text, source, *_ in rows:
        text = text or ""
        words = WORD.findall(text)
        failed = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                  "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search("[#$%&*|]", text)),
                  "E": doc is not None and first[text] < doc}
        parts.setdefault(source or "", []).append(({k for k, v in failed.items() if v}, doc in good, doc in toxic))
    out = {}
    for part, docs in parts.items():
        removed_by = Counter()
        for order in itertools.permutations("ABCDE"):
            left = docs
            for step, f in enumerate(order, 1):
                gone = [d for d in left if f in d[0]]
                left = [d for d in left if f not in d[0]]
                removed_by[f] += len(gone)
                out[part, "".join(order), step] = [len(left), len(gone), sum(f in d[0] for d in docs) - len(gone),
                                                   sum(d[0] == {f} for d in docs), sum(d[1] for d in gone), sum(d[2] for d in gone)]
        for (p, order, step), counts in out.items():
            if p == part:
                counts.append(removed_by[order[step - 1]])
    return out


@pytest.fixture(scope="module")
def labels():
    rnd = random.Random(5)
    return [(rnd.randint(0, 150), rnd.choice([0, 1, None]), rnd.choice([0, 1, None])) for _ in range(90)] + [(None, 1, 1)]


def test_audit_matches_a_walk_through_all_orders(spark, labels):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, part string, good int").repartition(4)
    found = audit_documents(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    want = expected(rows, labels)
    assert len(found) == len(want) == 120 * 5 * 3
    assert {(r.part, r.filter_order, r.step): [r[c] for c in COUNTS] for r in found} == want


def test_no_documents_give_no_rows(spark, labels):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert audit_documents(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).count() == 0
