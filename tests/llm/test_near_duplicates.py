"""Near-duplicate classes against all pairs, on texts made up for the test."""

import random
import time

import numpy as np
import pytest

from newsflow.llm.near_duplicates import are_similar, band_keys, common_in_order, near_duplicate_classes, ordered_similarity
from newsflow.llm.words import occurrence_labelled, shingle_hashes, word_hashes


def _text(rng, n):
    return [f"w{rng.randrange(5000)}" for _ in range(n)]


def test_copies_and_edits_are_found_and_others_left_alone(docs):
    rng = random.Random(1)
    texts = []
    for _ in range(30):
        base = _text(rng, 200)
        edited = [w if rng.random() > 0.01 else "new" for w in base]
        half = base[:100] + _text(rng, 100)
        texts += [" ".join(base), " ".join(base), " ".join(edited).upper(), " ".join(half)]
    got = {r.doc_id: r.class_id for r in near_duplicate_classes(docs(texts)).collect()}
    sets = [set(shingle_hashes(word_hashes(t)).tolist()) for t in texts]
    for i in range(len(texts)):
        for j in range(i):
            similar = len(sets[i] & sets[j]) / len(sets[i] | sets[j]) >= 0.8
            assert similar == (got[i] == got[j]), (i, j)


def test_a_large_group_of_edited_copies_is_one_class(docs):
    rng = random.Random(2)
    base = _text(rng, 150)
    texts = [" ".join(base)]
    for _ in range(400):
        own = list(base)
        for _ in range(2):
            own[rng.randrange(150)] = f"e{rng.randrange(10**6)}"
        texts.append(" ".join(own))
    got = near_duplicate_classes(docs(texts)).collect()
    assert {r.class_id for r in got} == {0}


def test_edited_copies_without_their_original_find_every_partner(docs):
    rng = random.Random(3)
    base = _text(rng, 300)
    texts = []
    for _ in range(150):
        own = list(base)
        for _ in range(4):
            own[rng.randrange(300)] = f"e{rng.randrange(10**6)}"
        texts.append(" ".join(own))
    got = {r.doc_id: r.class_id for r in near_duplicate_classes(docs(texts)).collect()}
    tags = [shingle_hashes(word_hashes(t)) for t in texts]
    bands = [set(band_keys(occurrence_labelled(t)).tolist()) for t in tags]
    meeting = [(i, j) for i in range(len(texts)) for j in range(i) if bands[i] & bands[j]]
    linked = [(i, j) for i, j in meeting if ordered_similarity(tags[i], tags[j], 0.8) >= 0.8]
    assert linked and all(got[i] == got[j] for i, j in linked)


def test_odd_rows(docs, odd_texts):
    table = docs(odd_texts)
    got = {r.doc_id: (r.class_id, r.links) for r in near_duplicate_classes(table.union(table)).collect()}
    assert len(got) == len(odd_texts)
    assert got[1] == got[0] and got[7] == got[6]
    assert all(got[i] == (i, 0) for i in (0, 2, 3, 4, 5, 6, 8, 9, 10))
    assert near_duplicate_classes(table.limit(0)).collect() == []


@pytest.mark.parametrize("seed", range(20))
def test_common_in_order_matches_the_textbook(seed):
    rng = random.Random(seed)
    a, b = ([rng.randrange(8) for _ in range(rng.randrange(40))] for _ in range(2))
    best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
    assert common_in_order(np.array(a, np.uint32), np.array(b, np.uint32), 50) == best[-1][-1]


@pytest.mark.parametrize("seed", range(20))
def test_a_band_limits_how_far_apart_matches_lie(seed):
    rng = random.Random(seed)
    a, b = ([rng.randrange(8) for _ in range(rng.randrange(1, 40))] for _ in range(2))
    a[0], b[0], a[-1], b[-1] = 100, 101, 102, 103  # no common ends, which are matched whatever the band
    for band in (0, 1, 3, 10):
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = max(best[i][j] + (x == y and abs(i - j) <= band), best[i][j + 1], best[i + 1][j])
        assert common_in_order(np.array(a, np.uint32), np.array(b, np.uint32), band) == best[-1][-1]


def test_long_copies_are_aligned_in_time_that_grows_with_their_length():
    rng = np.random.default_rng(4)
    took = []
    for n in (50_000, 400_000):
        a = rng.integers(0, 2**32, n, dtype=np.uint32)
        b = a.copy()
        b[:: n // 500] = 7
        b = np.delete(b, [5, n // 2])
        start = time.process_time()
        assert are_similar(a, b, 0.8) and not are_similar(a, b[: n // 2], 0.8)
        took.append(time.process_time() - start)
    assert took[1] < 16 * took[0] + 1


def test_texts_that_share_a_long_passage_are_left_apart(docs):
    rng = random.Random(9)
    passage = _text(rng, 60)
    texts = [" ".join(_text(rng, 50) + passage + _text(rng, 50)) for _ in range(300)]
    copy = texts[7].replace(texts[7].split()[3], "changed")
    got = {r.doc_id: r.class_id for r in near_duplicate_classes(docs([*texts, copy])).collect()}
    assert got == {i: i for i in range(300)} | {300: 7}


def test_texts_around_a_large_group_of_copies_are_not_compared_with_all_of_it(docs, monkeypatch):
    from newsflow.llm import bucket_links

    compared = []
    keep = bucket_links.stored

    def counted(df, purpose):
        table = keep(df, purpose)
        if purpose.endswith(("-led", "-pairs")):
            compared.append(table.count())
        return table

    monkeypatch.setattr(bucket_links, "stored", counted)
    rng = random.Random(5)
    base = _text(rng, 150)

    def without(n):
        gone = set(rng.sample(range(150), n))
        return " ".join(w for i, w in enumerate(base) if i not in gone)

    texts = [" ".join(base)] + [without(1) for _ in range(300)] + [without(6) for _ in range(150)]
    got = {r.doc_id: r.class_id for r in near_duplicate_classes(docs(texts)).collect()}
    assert all(got[i] == 0 for i in range(301))
    assert sum(compared) < 10 * len(texts)


def test_moved_parts_meet_their_own_copies(docs):
    rng = random.Random(6)
    base = _text(rng, 400)
    moved = base[200:] + base[:200]
    edit = lambda words, at: " ".join([*words[:at], "edited", *words[at + 1 :]])
    texts = [" ".join(base), *[edit(base, 10 * k) for k in range(20)], *[edit(moved, 10 * k + 5) for k in range(8)]]
    got = {r.doc_id: r.class_id for r in near_duplicate_classes(docs(texts)).collect()}
    assert got == {i: 0 if i < 21 else 21 for i in range(29)}
