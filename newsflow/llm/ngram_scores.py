"""How predictable each document is: stupid-backoff scores from counts of one to three words.

The score of a word after two others is the count of all three over the count of the first two.
When no other document has the three, it is 0.4 times the score after one word, and when no
other has those two either, 0.4 times more the word's share of all words. A document's own
words are taken out of the counts first, so that no text vouches for itself. The document's
score is the mean logarithm over its words.

Every n-gram of the text is counted, however rare. Documents are gathered into blocks; each
block deals its distinct n-grams into partitions by hash, where they are added up, and hears back
how often other blocks have them. An n-gram so travels once per block, only those that several
blocks have get an answer, and no count table has to fit one machine.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.llm.tables import stored
from newsflow.llm.words import mix, word_hashes
from newsflow.session import ship_package
from newsflow.sources.tables import read_table

BACKOFF = 0.4
LONGEST = 3
BLOCK_WORDS = 1 << 20
WORDS_PER_PARTITION = 1_000_000
KEY_BYTES = 6
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _planes(values: np.ndarray, width: int) -> bytes:
    """The lowest ``width`` bytes of each number, compressed, all first bytes first: small numbers so
    have long runs of equal bytes."""
    return zlib.compress(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes(), 1)


def _from_planes(data: bytes, width: int) -> np.ndarray:
    data = zlib.decompress(data)
    values = np.zeros((len(data) // width, 8), np.uint8)
    values[:, :width] = np.frombuffer(data, np.uint8).reshape(width, -1).T
    return values.view("<u8").ravel()


def _own_counts(docs: np.ndarray, items: np.ndarray) -> np.ndarray:
    """For each occurrence, how often its item occurs in its document; below 2**27 and 2**37."""
    _, place, count = np.unique(items.astype(np.uint64) << np.uint64(27) | docs.astype(np.uint64), return_inverse=True, return_counts=True)
    return count[place]


def _ngrams(sizes: np.ndarray, words: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For one word, two and so on: the places where an n-gram ends, and its 64-bit keys."""
    within = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    ends, keys = np.arange(len(words)), words
    found = [(ends, keys)]
    for n in range(1, LONGEST):
        longer = np.flatnonzero(within[ends] >= n)
        # The n-gram before ends one place earlier, which is the entry before in ``keys``.
        keys = mix(keys[longer - 1] * _STEP + words[ends[longer]] + np.uint64(n))
        ends = ends[longer]
        found.append((ends, keys))
    return found


def _block(row) -> tuple[np.ndarray, np.ndarray]:
    """Words per document, and the hash of every word, of a stored block."""
    words = _from_planes(row.words, 4)
    return np.frombuffer(row.sizes, "<u4").astype(np.int64), _from_planes(row.vocabulary, 8)[words]


def _log_scores(sizes: np.ndarray, words: np.ndarray, elsewhere: list[tuple[np.ndarray, np.ndarray]], all_words: int) -> np.ndarray:
    """Sum of log scores per document; ``elsewhere``: places among the block's distinct n-grams, sorted by
    key, and how often other blocks have those."""
    levels = _ngrams(sizes, words)
    docs = np.repeat(np.arange(len(sizes)), sizes)
    _, place, totals = np.unique(np.concatenate([keys for _, keys in levels]), return_inverse=True, return_counts=True)
    for shared, count in elsewhere:
        totals[shared] += count
    others = []  # per length and last word: how often other documents have the n-gram
    for ends, _ in levels:
        here, place = place[: len(ends)], place[len(ends) :]
        count = np.zeros(len(words), np.int64)
        count[ends] = totals[here] - _own_counts(docs[ends], here)
        others.append(count)
    score = np.log((others[0] + 0.5) / (all_words + 1))
    for n in range(1, LONGEST):
        ends = levels[n][0]
        seen = others[n][ends]
        score[ends] = np.where(seen > 0, np.log(np.maximum(seen, 1) / (others[n - 1][ends - 1] + 1)), np.log(BACKOFF) + score[ends])
    after_first = levels[1][0]
    return np.bincount(docs[after_first], score[after_first], minlength=len(sizes))


def predictability(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, score``: mean log score of the words after the first, in every document.

    Higher is more predictable. ``docs`` has ``doc_id, text``. Texts of fewer than two words, null texts
    included, have a null score. Rows that share an id are scored one by one and give one mean.
    """
    ship_package(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, hashes, held = [], [], 0

        def block() -> pd.DataFrame:
            vocabulary, words, n = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
            frequent = np.argsort(-n, kind="stable")  # frequent words get small numbers
            number = np.empty(len(frequent), np.int64)
            number[frequent] = np.arange(len(frequent))
            sizes = np.array([len(h) for h in hashes], "<u4")
            row = (uuid.uuid4().hex, held, ids, sizes.tobytes(), _planes(number[words], 4), _planes(vocabulary[frequent], 8))
            return pd.DataFrame([row], columns=["block", "n_words", "ids", "sizes", "words", "vocabulary"])

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].tolist(), batch["text"]):
                ids.append(doc_id)
                hashes.append(word_hashes(text))
                held += len(hashes[-1])
                if held >= BLOCK_WORDS:
                    yield block()
                    ids, hashes, held = [], [], 0
        if ids:
            yield block()

    blocks = stored(
        docs.select("doc_id", "text").mapInPandas(gather, f"block string, n_words long, ids array<{kind}>, sizes binary, words binary, vocabulary binary"),
        "ngram-blocks",
    )
    all_words = blocks.agg(F.sum("n_words")).first()[0] or 0
    bits = max(6, int(np.ceil(np.log2(max(1, all_words / WORDS_PER_PARTITION)))))

    # A partition's keys agree in their first bits; the next six bytes tell its few million apart.
    low, kept = np.uint64(max(0, 64 - bits - 8 * KEY_BYTES)), np.uint64(2 ** (8 * KEY_BYTES) - 1)

    def steps(keys: np.ndarray) -> bytes:
        """Sorted keys as the steps between them, which are smaller."""
        return _planes(np.diff((keys >> low) & kept, prepend=np.uint64(0)), KEY_BYTES)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                keys, n = np.unique(np.concatenate([k for _, k in _ngrams(*_block(row))]), return_counts=True)
                borders = np.searchsorted(keys >> np.uint64(64 - bits), np.arange((1 << bits) + 1, dtype=np.uint64))
                cuts = [(k, a, b) for k, (a, b) in enumerate(zip(borders.tolist(), borders[1:].tolist())) if a < b]
                rows = [(k, row.block, a, steps(keys[a:b]), _planes(n[a:b], 4)) for k, a, b in cuts]
                yield pd.DataFrame(rows, columns=["part", "block", "start", "keys", "n"])

    def add_up(rows: pd.DataFrame) -> pd.DataFrame:
        place = np.unique(np.concatenate([np.cumsum(_from_planes(k, KEY_BYTES)) for k in rows["keys"]]), return_inverse=True)[1]
        totals = np.bincount(place, np.concatenate([_from_planes(n, 4) for n in rows["n"]]))
        answers, done = [], 0
        for row in rows.itertuples(index=False):
            own = _from_planes(row.n, 4).astype(np.int64)
            others = totals[place[done : done + len(own)]].astype(np.int64) - own
            answers.append((row.block, row.start, np.packbits(others > 0).tobytes(), _planes(others[others > 0], 8)))
            done += len(own)
        return pd.DataFrame([a for a in answers if a[3]], columns=["block", "start", "shared", "others"])

    def score(blocks: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        row = next(blocks.itertuples(index=False))
        sizes, words = _block(row)
        places = lambda answer: answer.start + np.flatnonzero(np.unpackbits(np.frombuffer(answer.shared, np.uint8)))
        elsewhere = [(places(a), _from_planes(a.others, 8).astype(np.int64)) for a in answers.itertuples(index=False)]
        return pd.DataFrame({"doc_id": row.ids, "n_words": sizes, "total": _log_scores(sizes, words, elsewhere, all_words)})

    counted = blocks.mapInPandas(deal, "part int, block string, start int, keys binary, n binary").groupBy("part").applyInPandas(add_up, "block string, start int, shared binary, others binary")
    scores = blocks.groupBy("block").cogroup(counted.groupBy("block")).applyInPandas(score, f"doc_id {kind}, n_words long, total double")
    scores = scores.groupBy("doc_id").agg(F.sum("n_words").alias("n_words"), F.sum("total").alias("total"))
    return scores.select("doc_id", "n_words", F.when(F.col("n_words") > 1, F.col("total") / (F.col("n_words") - 1)).alias("score"))


def document_predictability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score of every document of the table ``documents`` against all the others."""
    return predictability(read_table(spark, data_dir, "documents"))
