"""Text operators against brute force and the tokenizers' own libraries, on rows made up for the tests."""

import collections
import hashlib
import math
import os
import random
import re
import time
import zlib

import numpy as np
import pytest
import sentencepiece
import tokenizers

import corpus_pipeline
from quarry.llm import language, line_dedup, main_text, mixing, near_dup, pieces, text_scoring, token_files
from quarry.llm.segments import SegmentTable
from quarry.llm.storage import new_folder, write_out

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, row string, position int"


def made_up_rows():
    """Random words with near copies, shared lines, repeated rows, missing values and a long text."""
    rnd = random.Random(4)
    words = ["".join(rnd.choices("abcdeßé", k=rnd.randint(1, 6))) for _ in range(300)]
    texts = [None, "", " \n\t", "One", "one  TWO", "x" * 500, "shared line of text\n" * 3, " Shared LINE of text \nown", "a b ① <|endoftext|> 日本"]
    for _ in range(25):
        base = rnd.choices(words, k=rnd.randint(3, 120))
        texts.append(" ".join(base))
        for _ in range(rnd.randint(0, 4)):
            copy = [w if rnd.random() > 0.015 else rnd.choice(words) for w in base]
            texts.append(" ".join(copy) + rnd.choice(["", "\nshared line of text"]))
    texts += [texts[12]] * 30 + [" ".join(rnd.choices(words, k=20000))]
    rows = [(i, t, rnd.choice(["en", None]), rnd.choice(["hot", "hot", "b", None]), "clash", i) for i, t in enumerate(texts)]
    return rows + [rows[11], (None, texts[12], None, None, None, None)]


@pytest.fixture(scope="module")
def rows():
    return made_up_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.mark.parametrize("block", [near_dup.BLOCK, 2])
def test_near_duplicates_match_all_pairs(docs, rows, block, monkeypatch):
    monkeypatch.setattr(near_dup, "BLOCK", block)
    sets = {}
    for doc, text, *_ in rows:
        words = WORD.findall((text or "").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")))
        sets[doc] = {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set()
    ids = sorted(d for d in sets if d is not None)
    group = {d: d for d in ids}
    for a in ids:
        for b in ids:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    found = near_dup.near_duplicate_groups(docs, width=3, percent=85).collect()
    assert len(found) == len(rows)
    assert all((r["component_id"], r["n_shingles"], r["kept"]) == (
        group.get(r["doc_id"]), len(sets[r["doc_id"]]), r["doc_id"] is None or group[r["doc_id"]] == r["doc_id"]) for r in found)
    assert len(set(group.values())) < len(ids) - 30


def test_pairs_at_a_lower_threshold_are_found(spark):
    # Pairs of texts with 8 of 10 words in common, and no other link.
    rows = [(2 * i + k, " ".join(f"{i}w{w}" for w in [*range(8), 8 + k])) for i in range(10000) for k in (0, 1)]
    found = near_dup.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), width=1, percent=80)
    assert found.where("NOT kept").count() >= 9993


def test_shared_lines_stay_in_the_first_document(docs, rows):
    key = lambda line: line.strip(line_dedup.WHITE_SPACE).lower()
    place = lambda doc: math.inf if doc is None else doc
    first = {}
    for doc, text, *_ in rows:
        for line in (text or "").split("\n"):
            first[key(line)] = min(place(doc), first.get(key(line), math.inf))
    expected = collections.Counter()
    for doc, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or first[key(x)] == place(doc)]
        expected[doc, "\n".join(kept), len(lines), len(lines) - len(kept)] += 1
    found = line_dedup.drop_shared_lines(docs).collect()
    assert collections.Counter((r["row"]["doc_id"], r["text"], r["n_lines"], r["n_dropped"]) for r in found) == expected


def test_pieces_match_the_library(docs, rows):
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE))
    for r in pieces.encode_pieces(docs).collect():
        ids = library.encode(r["row"]["text"] or "")
        assert r["token_ids"] == ids and r["decoded"] == library.decode(ids)


def test_merge_rounds_on_odd_segments():
    path = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE)
    codec = pieces.PieceCodec(open(path, "rb").read())
    rnd = random.Random(9)
    texts = ["".join(rnd.choices("abhnothe-=. \n▁①", k=rnd.randint(0, 40))) for _ in range(3000)] + ["hahaha" * 9, " " * 70, "====" * 30]
    ids, counts = codec.encode(texts)
    assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == codec.library.encode(texts)


def test_token_files_round_trip(spark, docs, rows):
    library = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE))
    path = new_folder(spark, "token-test")
    token_files.write_token_files(docs, path, end_id=2)
    written = token_files.read_token_files(spark, path)
    stored = written.orderBy("place").collect()
    assert [r["doc_id"] for r in stored] == sorted((r[0] for r in rows), key=lambda d: -1 if d is None else d)
    texts = {r[0]: r[1] or "" for r in rows}
    assert all(r["token_ids"] == library.encode(texts[r["doc_id"]], add_special_tokens=False).ids + [2] for r in stored)
    start = 0
    for r, s in zip(sorted(token_files.token_index(written).collect(), key=lambda r: r["start"]), stored):
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (start, len(s["token_ids"]), zlib.crc32(np.array(s["token_ids"], "<u4").tobytes()))
        start += r["n_tokens"]


def test_scores_match_counts(docs, rows):
    fold = lambda doc: zlib.crc32(str("" if doc is None else doc).encode()) % 7
    split = lambda text: WORD.findall((text or "").lower()) + [None]
    counts = collections.Counter(t for doc, text, *_ in rows if fold(doc) != 2 for t in split(text))
    total = sum(counts.values())
    found = text_scoring.score_documents(docs).collect()
    texts = {r[0]: r[1] for r in rows}
    assert len(found) == len(rows)
    for r in found:
        words = split(texts[r["doc_id"]])
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (fold(r["doc_id"]) == 2, len(words), sum(w in counts for w in words), total)
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words))
        assert r["score"] < 0
    assert sum(r["score"] for r in found) > sum(r["base_score"] for r in found)


def test_every_source_keeps_its_share(docs, rows):
    placed = sorted(mixing.mix_sources(docs, {"hot": 3, "b": 2}, block_rows=2).collect(), key=lambda r: r["position"])
    assert len(placed) == len({r["position"] for r in placed}) == len(rows)
    slots = {r["slot"]: r for r in placed}
    assert sorted(slots) == list(range(len(slots)))
    shares, done = {"hot": 3 / 6, "b": 2 / 6, None: 1 / 6}, collections.Counter()
    for slot in (s for s in sorted(slots) if slots[s]["phase"] == 0):
        done[slots[slot]["row"]["source"]] += 1
        assert all(abs(done[name] - share * (slot + 1)) < 1 for name, share in shares.items())


def test_sources_of_unequal_size_last_to_the_end(spark):
    docs = spark.createDataFrame([(i, "hot" if i % 2 else f"s{i % 10}") for i in range(2000)], "doc_id long, source string")
    placed = sorted(mixing.mix_sources(docs, block_rows=4).collect(), key=lambda r: r["position"])
    done = 0
    for n, r in enumerate(placed, 1):
        done += r["row"]["source"] == "hot"
        assert abs(done - n / 2) < 8


def test_mixed_order_outlasts_files(spark):
    docs = spark.createDataFrame([(i, f"text {i}", "en", f"s{i % 4}") for i in range(640)], "doc_id long, text string, lang string, source string")
    mixed = write_out(corpus_pipeline.mixed_sources(spark, docs, "").repartition(7), "mixed")
    found = corpus_pipeline.encoded_pieces(spark, mixed, "").orderBy("position").collect()
    assert sorted(r["doc_id"] for r in found) == list(range(640))
    for start in range(0, 640, 64):
        assert set(collections.Counter(r["source"] for r in found[start:start + 64]).values()) == {16}


def test_language_of_held_out_texts(spark):
    rnd = random.Random(3)
    words = {"aa": "der und nicht eine mit sich auch".split(), "bb": "les des est une dans pour qui".split()}
    rows = [(i, " ".join(rnd.choices(words[lang], k=8)), lang) for i in range(200) for lang in (rnd.choice(["aa", "bb"]),)]
    model = language.fit_language_model(spark.createDataFrame(rows[:150] + [(None, "x", "aa"), (999, None, None)], "doc_id long, text string, lang string"))
    odd = [(1000, None, "und"), (1001, "12 34 !", "und"), (1002, "", "und")]
    asked = spark.createDataFrame(rows[150:] + odd, "doc_id long, text string, lang string")
    found = asked.select("lang", language.predicted_language(asked["text"], model).alias("p")).collect()
    assert all(r["p"]["lang_pred"] == r["lang"] and 0 <= r["p"]["score"] <= 1 for r in found)


def test_language_step_fills_in_and_rejects(spark):
    rnd = random.Random(3)
    words = {"aa": "der und nicht eine mit sich auch".split(), "bb": "les des est une dans pour qui".split()}
    rows = [(i, " ".join(rnd.choices(words[lang], k=8)), lang) for i in range(200) for lang in (rnd.choice(["aa", "bb"]),)]
    # Made up for the test: texts without a label, noise, and a labelled text without letters.
    odd = [(1000, "und nicht mit der", None), (1001, "pour les dans", None), (1002, "12 x 34 !", None), (1003, "жщ ъы", None), (1004, "12 34", "aa")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    found = {r["doc_id"]: r["lang"] for r in corpus_pipeline.recognised_language(spark, docs, "").collect()}
    assert found == {i: lang for i, _, lang in rows} | {1000: "aa", 1001: "bb"}


def test_main_text(spark):
    page = ("<html><nav><a href=x>Home</a></nav><script>'</p>'</script><div class='entry content'><h1>A &amp; B</h1><p>First  text,\nwith <b>bold</b> words.<p>Second text.</div>"
            "<div class=comments><p>I like it.</p></div><footer>end</footer></html>")
    pages = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<p")], "page_id long, html string")
    samples = spark.createDataFrame([(main_text.PLAIN_PAGE.replace("first", w),) for w in "abcdefghijklmnopqrstuvwxyz"], "html string")
    model = main_text.fit_page_model(samples)
    found = {r[0]: r[1] for r in pages.select("page_id", main_text.main_text(pages["html"], model)).collect()}
    assert found[1] == "A & B\nFirst text, with bold words.\nSecond text." and found[2] == found[3] == ""


@pytest.mark.parametrize("tag", ["article", "div class='post-body'"])
def test_main_text_leaves_out_what_stands_inside_the_article(tag):
    """A page made up for the test, with an advert, a notice and comments in the element of its article."""
    story = ["A title", "The first text tells, with some words, what happened here.", "The second one adds more, and ends.", "A last word on it."]
    page = (f"<html><body><{tag}><h1>{story[0]}</h1><p>{story[1]}</p><div class='ad'><p>Buy these shoes now, they are cheap.</p></div><p>{story[2]}</p>"
            f"<div class=notice>We use cookies, as all do.</div><p>{story[3]}</p><section class='comments'><p>I think that this is wrong, and badly written.</p>"
            f"<p>Great read, thanks!</p></section></{tag.split()[0]}></body></html>")
    plain = main_text.PLAIN_PAGE
    samples = [plain.replace("first", w).replace("A heading", w * 9) for w in "abcdefghijklmnopqrstuvwxyz" * 4]
    model = main_text.fit_labeller(list(main_text.training_pages(samples)))
    blocks = main_text.page_blocks(page)
    assert [b[0] for b, label in zip(blocks, model.labels(blocks)) if label] == story
    if tag == "article":
        assert main_text.own_labels(blocks) == [int(b[0] in story) for b in blocks]


@pytest.mark.parametrize("page, blocks", [("a<b " * 250_000, 1), ("<!a " * 250_000, 1), ("<b<b" * 250_000, 1), ("<p '>x</p>" + "<p \"" * 250_000 + "<p>y", 2)])
def test_broken_pages_take_no_longer_than_others(page, blocks):
    started = time.process_time()
    assert len(main_text.page_blocks(page)) == blocks
    assert time.process_time() - started < 5


def test_no_pages(spark):
    pages = spark.createDataFrame([], "page_id long, html string")
    assert pages.select(main_text.main_text(pages["html"], main_text.fit_page_model(pages))).count() == 0


@pytest.mark.parametrize("job", [near_dup.near_duplicate_groups, line_dedup.drop_shared_lines, pieces.encode_pieces,
                                 text_scoring.score_documents, mixing.mix_sources])
def test_empty_table(spark, job):
    assert job(spark.createDataFrame([], SCHEMA)).count() == 0


def test_words_are_encoded_as_the_library_does():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE), encoding="utf-8") as file:
        encoder = token_files.TextEncoder(file.read())
    words = [" ab", " it's", " x1,2!", "ab", " \n", "\n", " a\u0085b", " a ", " né", " 漢字", " 🙂", " --", "  ab", "", " "]
    for segments in (words, words * 20, [*words, " <|endoftext|>"], [" ab"], ["ab"], []):
        ids, counts = encoder._encode_segments(segments)
        expected = [encoder.library.encode(s, add_special_tokens=False).ids for s in segments]
        assert counts.tolist() == [len(e) for e in expected]
        assert ids.tolist() == [i for e in expected for i in e]


def test_words_that_follow_a_failure_are_encoded():
    def encode(segments):
        if "bad" in segments:
            raise ValueError("bad")
        return np.array([len(s) for s in segments], np.int32), np.ones(len(segments), np.int64)

    table = SegmentTable(encode)
    with pytest.raises(ValueError):
        table.assemble([["a", "bad"]])
    ids, counts = table.assemble([["abc", "a"], [], ["abc"]])
    assert ids.tolist() == [3, 1, 3] and counts.tolist() == [2, 0, 1]
