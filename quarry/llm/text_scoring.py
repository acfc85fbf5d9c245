"""Scores of documents under a deleted-interpolation language model.

The probability of a word after the one before it is a mixture of its
maximum-likelihood estimates from word pairs and single words and of a uniform
one.  The weights depend on how often the earlier word was seen and are learned
by expectation-maximisation on a part of the training documents whose counts
are held out.

Counts never gather in one place.  Documents are dealt into blocks; a block
sends each of its distinct words and pairs once, as sorted 64-bit hashes with
their counts, to the task that owns that range of hashes, and gets the totals
of all blocks back.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.language import fold
from quarry.llm.storage import write_out
from quarry.llm.wordhash import mix, text_chunks, word_hashes
from quarry.sources.tables import read_table

#: Characters of text in a block.
BLOCK_CHARS = 8 << 20
#: Ends each text and stands before its first word.
END = np.uint64(0x1234567890ABCDEF)
#: Context-frequency buckets: the bit length of the context's count.
BUCKETS = 40
#: Steps of estimates in the held-out histogram: eighths of a power of two, down to 2 ** -60.
STEPS = 480


def pack(values: np.ndarray) -> bytes:
    """Whole numbers byte plane by byte plane, so that small ones compress well."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<u8").ravel()


def tokens(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words followed by its end, and the number of these tokens of each text."""
    words, sizes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for part in text_chunks(texts):
        found, counts = word_hashes(texts[part])
        words.append(np.insert(found, np.cumsum(counts), END))
        sizes.append(counts + 1)
    return np.concatenate(words), np.concatenate(sizes)


def word_pairs(words: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The word before each token, and the hash of both."""
    before = np.concatenate(([END], words[:-1]))[:len(words)]
    return before, mix(before * np.uint64(0x2545F4914F6CDD1D) + words)


def fit_weights(histogram: np.ndarray, uniform: float, rounds: int = 50) -> np.ndarray:
    """Weights of pair, word and uniform estimates for each bucket.

    ``histogram`` has rows of bucket, pair step, word step and count.  Weights
    start equal; a bucket without held-out tokens takes those of all tokens.
    """
    def estimate(rows: np.ndarray) -> np.ndarray:
        parts = np.stack([np.where(rows[:, i] < STEPS, 2.0 ** (-rows[:, i] / 8), 0) for i in (1, 2)] + [np.full(len(rows), uniform)], 1)
        weights = np.full(3, 1 / 3)
        for _ in range(rounds):
            share = parts * weights
            share *= (rows[:, 3] / share.sum(1))[:, None]
            weights = share.sum(0) / share.sum()
        return np.maximum(weights, 1e-6) / np.maximum(weights, 1e-6).sum()

    everything = estimate(histogram) if len(histogram) else np.full(3, 1 / 3)
    return np.array([estimate(own) if len(own := histogram[histogram[:, 0] == b]) else everything for b in range(BUCKETS)])


def _bucket(count: np.ndarray) -> np.ndarray:
    return np.minimum(np.ceil(np.log2(count + 1.0)), BUCKETS - 1).astype(np.int64)


def score_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", folds: int = 7,
                    held_out: int = 2, tuning: int = 3) -> DataFrame:
    """Log10 probabilities of all documents, by counts of those outside the held-out fold.

    A document's fold is the CRC-32 of its id as text modulo ``folds``; the
    ``tuning`` fold sets the mixture weights and then counts as training data.
    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and one end),
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score``
    (single words with add-one smoothing) and ``score`` (the mixture).

    A missing text is empty and has only its end.  A missing id counts as an
    empty one.  Without training documents every token is equally likely.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                       fold(F.col(id_col), folds).cast("int").alias("fold"))
    blocks = max(1, -(-(rows.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS))
    # The tuning fold has blocks of its own, below zero, so that it can be read without the others.
    is_tuning, place = F.col("fold") == tuning, F.xxhash64("doc_id", "text")
    rows = rows.withColumn("block", F.when(is_tuning, -1 - F.pmod(place, F.lit(-(-blocks // folds)))).otherwise(F.pmod(place, F.lit(blocks))).cast("int"))

    def ask(table: pa.Table) -> pa.Table:
        words, sizes = tokens(table["text"].to_pylist())
        part = np.repeat(table["fold"].to_numpy(), sizes)
        out: dict[str, list] = {name: [] for name in ("owner", "kind", "block", "codes", "main", "tuning")}
        for kind, codes in enumerate((words, word_pairs(words, sizes)[1])):
            order = np.argsort(codes)
            codes, folds_of = codes[order], part[order]
            first = np.flatnonzero(np.concatenate(([True], codes[1:] != codes[:-1])))
            codes = codes[first]
            main = np.add.reduceat((folds_of != held_out) & (folds_of != tuning), first, dtype=np.int64)
            tuned = np.add.reduceat(folds_of == tuning, first, dtype=np.int64)
            owner = ((codes >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int64)
            cuts = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1], [True])))
            for a, b in zip(cuts[:-1], cuts[1:]):
                for name, value in (("owner", owner[a]), ("kind", kind), ("block", table["block"][0].as_py()),
                                    ("codes", pack(np.diff(codes[a:b], prepend=np.uint64(0)))), ("main", pack(main[a:b])), ("tuning", pack(tuned[a:b]))):
                    out[name].append(value)
        return pa.table(out, schema=request)

    def total(table: pa.Table) -> pa.Table:
        codes = [np.cumsum(unpack(x), dtype=np.uint64) for x in table["codes"].to_pylist()]
        distinct, at = np.unique(np.concatenate(codes), return_inverse=True)
        sums = {}
        for name in ("main", "tuning"):
            counts = np.concatenate([unpack(x) for x in table[name].to_pylist()])
            sums[name] = np.bincount(at, counts, len(distinct)).astype(np.int64)
        places = np.split(at, np.cumsum([len(c) for c in codes])[:-1])
        known, all_tokens = sums["main"] > 0, sums["main"] + sums["tuning"]
        facts = np.zeros((4, len(codes)), np.int64)
        facts[:, 0] = known.sum(), sums["main"].sum(), (all_tokens > 0).sum(), all_tokens.sum()
        return pa.table({"owner": table["owner"], "kind": table["kind"], "block": table["block"],
                         "main": [pack(sums["main"][p]) for p in places], "tuning": [pack(sums["tuning"][p]) for p in places],
                         **{name: facts[i] for i, name in enumerate(("main_kinds", "main_tokens", "kinds", "tokens"))}})

    request = pa.schema([("owner", pa.int32()), ("kind", pa.int32()), ("block", pa.int32()), ("codes", pa.binary()), ("main", pa.binary()), ("tuning", pa.binary())])
    asked = rows.groupBy("block").applyInArrow(ask, "owner int, kind int, block int, codes binary, main binary, tuning binary")
    answers = write_out(asked.groupBy("owner", "kind").applyInArrow(
        total, "owner int, kind int, block int, main binary, tuning binary, main_kinds bigint, main_tokens bigint, kinds bigint, tokens bigint"), "counts")
    facts = answers.where("kind = 0").agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("main_kinds", "main_tokens", "kinds", "tokens")]).first()

    def counted(texts: pa.Table, answer: pa.Table, with_tuning: bool):
        """Tokens of a block's texts with the totals of each word, of the word before, and of both.

        The totals come back in the order of the block's distinct hashes, so
        all of its documents are needed to place them.
        """
        words, sizes = tokens(texts["text"].to_pylist())
        found = []
        for kind, codes in enumerate((words, word_pairs(words, sizes)[1])):
            own = answer.filter(pa.compute.equal(answer["kind"], kind)).sort_by("owner")
            totals = np.concatenate([unpack(x) for x in own["main"].to_pylist()]).astype(np.int64)
            if with_tuning:
                totals = totals + np.concatenate([unpack(x) for x in own["tuning"].to_pylist()]).astype(np.int64)
            distinct, at = np.unique(codes, return_inverse=True)
            found.append(totals[at])
            if not kind:
                end = totals[np.searchsorted(distinct, END)]
        before = np.concatenate(([end], found[0][:-1]))
        return sizes, found[0], before, found[1]

    def estimates(word, before, pair, n_tokens: int):
        return pair / np.maximum(before, 1), word / max(n_tokens, 1)

    def compare(texts: pa.Table, answer: pa.Table) -> pa.Table:
        _, word, before, pair = counted(texts, answer, with_tuning=False)
        with np.errstate(divide="ignore"):
            steps = [np.minimum(np.round(-8 * np.log2(p)), STEPS).astype(np.int64) for p in estimates(word, before, pair, facts[1])]
        keys, counts = np.unique((_bucket(before) * (STEPS + 1) + steps[0]) * (STEPS + 1) + steps[1], return_counts=True)
        return pa.table({"key": keys, "tokens": counts})

    def score(texts: pa.Table, answer: pa.Table) -> pa.Table:
        sizes, word, before, pair = counted(texts, answer, with_tuning=True)
        first = np.cumsum(sizes) - sizes
        by_pair, by_word = estimates(word, before, pair, facts[3])
        share = weights[_bucket(before)]
        value = np.log10(share[:, 0] * by_pair + share[:, 1] * by_word + share[:, 2] / (facts[2] + 1))
        return pa.table({"doc_id": texts["doc_id"], "held_out": pa.array(texts["fold"].to_numpy() == held_out), "n_tokens": sizes,
                         "n_known": np.add.reduceat(word > 0, first, dtype=np.int64), "train_tokens": np.full(len(sizes), facts[3]),
                         "base_score": np.add.reduceat(np.log10((word + 1) / (facts[3] + facts[2] + 1)), first),
                         "score": np.add.reduceat(value, first)})

    def by_block_of(answers: DataFrame):
        return answers.select("owner", "kind", "block", "main", "tuning").groupBy("block")

    steps = F.lit(STEPS + 1)
    histogram = (rows.where(is_tuning).groupBy("block").cogroup(by_block_of(answers.where("block < 0"))).applyInArrow(compare, "key bigint, tokens bigint")
                 .groupBy("key").agg(F.sum("tokens").alias("tokens"))
                 .select(F.floor(F.col("key") / (steps * steps)), F.floor(F.col("key") / steps) % steps, F.col("key") % steps, "tokens").collect())
    weights = fit_weights(np.array(histogram, float).reshape(-1, 4), 1 / (facts[0] + 1))
    id_type = docs.schema[id_col].dataType.simpleString()
    return rows.groupBy("block").cogroup(by_block_of(answers)).applyInArrow(
        score, f"doc_id {id_type}, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model that has not seen the held-out seventh."""
    return score_documents(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
