"""Token counts and packing against the tokenizer library itself."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from newsflow.llm.packing import best_fit, default_tokenizer, document_pieces, pack_pieces
from newsflow.llm.token_counts import count_tokens, spliced_count
from newsflow.llm.tokens import encoder, token_ids

RARE_SPACES = ["a  b", "a 　  b", "a\x85\n c", "'re 'll can't,won't", "a.b , c..  d\t\t", "  lead", "trail \n "]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_ids_equal_the_whole_text_encoding(tokenizer, odd_texts):
    texts = odd_texts + RARE_SPACES
    for text, ids in zip(texts, token_ids(texts, default_tokenizer()), strict=True):
        assert ids.tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids


def test_overlapping_chunks_give_the_same_count(tokenizer):
    rng = random.Random(4)
    for _ in range(30):
        text = "".join(rng.choice(["word", " ", "  ", "\n", "é", "漢字", ".", "x" * 90, " ", "<|endoftext|>"]) for _ in range(300))
        raw = np.frombuffer(text.encode(), np.uint8)
        assert spliced_count(raw, encoder(default_tokenizer()), chunk=200, overlap=8) == len(tokenizer.encode(text, add_special_tokens=False).ids)


def test_counts_of_odd_rows(tokenizer, docs, odd_texts):
    got = {r.doc_id: r for r in count_tokens(docs(odd_texts), default_tokenizer()).collect()}
    for i, text in enumerate(odd_texts):
        n = len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        assert (got[i].n_bytes, got[i].n_tokens, got[i].over_limit) == (len((text or "").encode()), n, n > 1024)
    assert count_tokens(docs(odd_texts).limit(0), default_tokenizer()).collect() == []


def test_packed_documents_can_be_put_together_again(tokenizer, docs, odd_texts):
    packed = pack_pieces(document_pieces(docs(odd_texts * 3), default_tokenizer())).collect()
    for i, text in enumerate(odd_texts * 3):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = sorted((r for r in packed if r.doc_id == i), key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(len(own)))
        assert sum(r.length for r in own) == len(ids) and all(r.length == 2048 for r in own[1:])
        assert all(zlib.crc32(ids[r.start : r.start + r.length].tobytes()) == r.ids_crc32 for r in own)
    by_sequence = {}
    for r in packed:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048
    assert len(by_sequence) <= -(-sum(r.length for r in packed) // 2048) + 1
    assert pack_pieces(document_pieces(docs([]), default_tokenizer())).collect() == []


def test_later_rounds_fill_open_sequences(spark, monkeypatch):
    monkeypatch.setattr("newsflow.llm.packing.PIECES_PER_TASK", 40)
    rng = random.Random(6)
    lengths = [rng.randrange(1, 60) for _ in range(400)]
    pieces = spark.createDataFrame([(i, n, "mine") for i, n in enumerate(lengths)], "doc_id long, length long, key string")
    packed = pack_pieces(pieces, capacity=100).collect()
    assert sorted((r.doc_id, r.length, r.key) for r in packed) == [(i, n, "mine") for i, n in enumerate(lengths)]
    spans = sorted((r.sequence_id, r.offset, r.length) for r in packed)
    assert all(b[1] == (a[1] + a[2] if a[0] == b[0] else 0) for a, b in zip(spans, spans[1:]))
    assert len({s for s, _, _ in spans}) <= 1.05 * sum(lengths) / 100 + 1


def test_best_fit_takes_the_fullest_bin():
    bins, offsets = best_fit(np.array([6, 7, 3, 4]), np.array([10, 11, 12, 13]), 10)
    assert bins.tolist() == [10, 11, 11, 10] and offsets.tolist() == [0, 0, 7, 6]
