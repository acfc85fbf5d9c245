"""Token alignments against loops over bytes and sets, on texts made up for the tests."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
import tokenizers

from quarry.llm import alignment
from quarry.llm.pieces import MODEL_FILE
from quarry.llm.token_files import TOKENIZER_FILE

PARTS = ["a", "the", " the", " ", "   ", "\n", "\r\n\t", "é", "日本語", "<s>", "<|endoftext|>", "<0x0A>", "\0", "🙂🙂", "　", "aaaaaaaaaaa", "12345", "ﬁ", "naïve", "'s"]


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(9)
    texts = [None, "", " ", "\n", "a▁b", "▁", "word " * 3000, "ab" * 4000]
    texts += ["".join(rnd.choices(PARTS, k=rnd.randint(1, 40))) for _ in range(250)]
    rows = [(i, t, "clash", [1]) for i, t in enumerate(texts)]
    return rows + [rows[40], rows[40], (None, texts[41], None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, row string, links array<int>").repartition(4)


@pytest.fixture(scope="module")
def encoded(rows):
    """Ids and byte ranges of both sides of each text, from the libraries' own encoding and one token at a time."""
    folder = os.environ["TOKENIZER_DIR"]
    a, b = tokenizers.Tokenizer.from_file(os.path.join(folder, TOKENIZER_FILE)), sentencepiece.SentencePieceProcessor(os.path.join(folder, MODEL_FILE))
    a.encode_special_tokens = True
    visible = list(range(33, 127)) + list(range(161, 173)) + list(range(174, 256))
    chars = {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(x for x in range(256) if x not in visible)}
    byte = {c: b for b, c in chars.items()}

    def side(ids, spell):
        out, at = [], 0
        for i in ids:
            out.append((i, at, at + len(spell(i))))
            at = out[-1][2]
        return out, b"".join(map(spell, ids))

    def spell_b(i):
        piece = b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode()

    found = []
    for _, text, *_ in rows:
        left, left_bytes = side(a.encode(" " + (text or ""), add_special_tokens=False).ids, lambda i: bytes(byte[c] for c in a.id_to_token(i)))
        right, right_bytes = side(b.encode(text or ""), spell_b)
        fits = text and left_bytes == right_bytes == (" " + text).encode()
        found.append((left, right) if fits else ([], []))
    return found


def overlaps(left, right):
    out, j = [], 0
    for i, (_, start, end) in enumerate(left):
        while right[j][2] <= start:
            j += 1
        k = j
        while k < len(right) and right[k][1] < end:
            out.append((i, k, min(end, right[k][2]) - max(start, right[k][1])))
            k += 1
    return out


def groups(left, right):
    ends = sorted({t[2] for t in left} & {t[2] for t in right})
    return [([i for i, t in enumerate(left) if s < t[2] <= e], [i for i, t in enumerate(right) if s < t[2] <= e]) for s, e in zip([0, *ends], ends)]


def test_products_match_dense_matrices():
    rnd = np.random.default_rng(1)
    left, right = rnd.integers(0, 4, 9), rnd.integers(1, 5, 12)
    right[-1] += max(0, left.sum() - right.sum())
    left[-1] += right.sum() - left.sum()
    dense = np.zeros((9, 12), int)
    for byte in range(left.sum()):
        dense[np.searchsorted(np.cumsum(left), byte, "right"), np.searchsorted(np.cumsum(right), byte, "right")] += 1
    rows, columns, values = alignment.row_product(alignment.SparseRows.runs(left), alignment.SparseRows.transposed_runs(right))
    assert list(zip(rows, columns, values)) == [(i, j, dense[i, j]) for i, j in np.argwhere(dense)]


def test_links_and_groups_of_every_text(docs, rows, encoded):
    want = Counter()
    for (doc, text, *_), (left, right) in zip(rows, encoded):
        shared = [(b[0], len(b)) for a, b in groups(left, right) for _ in a]
        want[repr((doc, [t[0] for t in left], [t[0] for t in right], overlaps(left, right), shared))] += 1
    found = alignment.align_tokens(docs).collect()
    assert Counter(repr((r.row.doc_id, r.a_ids, r.b_ids, [tuple(x) for x in r.links], [tuple(x) for x in r.shared])) for r in found) == want


@pytest.mark.parametrize("block", [alignment.BLOCK_BYTES, 300])
def test_report_counts_links_over_all_documents(docs, rows, encoded, block, monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK_BYTES", block)
    monkeypatch.setattr(alignment, "CHUNK_BYTES", 4 * block)
    links = [[(left[i][0], right[j][0]) for i, j, _ in overlaps(left, right)] for left, right in encoded]
    count = Counter(pair for found in links for pair in set(found))
    most = defaultdict(int)
    for (a, _), n in count.items():
        most[a] = max(most[a], n)
    want = Counter()
    for (doc, *_), (left, right), pairs in zip(rows, encoded, links):
        parts = groups(left, right)
        spelled = ";".join(",".join(str(left[i][0]) for i in a) + "|" + ",".join(str(right[i][0]) for i in b) for a, b in parts)
        want[doc, len(left), len(right), len(parts), len(pairs), sum(count[p] == most[p[0]] for p in pairs), sum(count[p] for p in pairs),
             hashlib.sha256(spelled.encode()).hexdigest() if spelled else ""] += 1
    assert Counter(map(tuple, alignment.alignment_report(docs).collect())) == want


def test_empty_table(docs):
    assert alignment.alignment_report(docs.limit(0)).count() == 0
    assert alignment.align_tokens(docs.limit(0)).count() == 0
