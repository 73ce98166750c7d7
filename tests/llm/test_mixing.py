"""Source targets against water-filling in plain Python, and the mix on odd rows."""

import random

import pytest

from newsflow.llm.mixing import mix_documents, sampling_plan, source_targets, with_copies


def _targets(sizes):
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    full, total = {}, sum(sizes.values())
    while True:
        free = [s for s in order if s not in full]
        left = total - sum(full.values())
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = [s for s in free if share[s] > 3 * sizes[s]]
        if not over:
            return full | share
        full |= {s: 3 * sizes[s] for s in over}


@pytest.mark.parametrize("seed", range(4))
def test_targets_and_words_taken(spark, seed):
    rng = random.Random(seed)
    sources = ["é", "z", "B", "a", None, "c1", "c2"][: 3 + seed]
    rows = [(i, rng.choice(sources), rng.choice([1, 5, 20, 300])) for i in range(3000)] + [(5000, "tiny", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    sizes = {}
    for _, s, n in rows:
        sizes[s] = sizes.get(s, 0) + n
    want = _targets(sizes)
    got = {r.source: r.target for r in source_targets(docs).collect()}
    assert got == pytest.approx(want)
    taken = dict.fromkeys(sizes, 0)
    for r in with_copies(docs, sampling_plan(docs)).collect():
        assert 0 <= r.copies <= 3
        taken[r.source] += r.copies * r.size
    for s, n in taken.items():
        assert abs(n - want[s]) <= max(4, 0.01 * want[s])


def test_mix_keeps_columns_and_reruns_agree(docs, odd_texts):
    table = docs(odd_texts).union(docs(["many words here for the second source"] * 5, source=None))
    first, again = (sorted(map(str, mix_documents(table).collect())) for _ in range(2))
    assert first == again and mix_documents(table).columns == table.columns
    assert mix_documents(table.limit(0)).collect() == []


def _misses(docs):
    words, aims = {}, {}
    for r in with_copies(docs, sampling_plan(docs)).collect():
        words[r.source] = words.get(r.source, 0) + r.copies * r.size
        aims[r.source] = r.target
    return {s: abs(words[s] - aims[s]) / aims[s] for s in aims}


def test_small_sources_meet_their_targets(spark):
    rng = random.Random(5)
    rows = [(i, f"s{i % 60:02}", int(rng.lognormvariate(5, 1)) + 1) for i in range(2400)]
    assert max(_misses(spark.createDataFrame(rows, "doc_id long, source string, size long")).values()) < 0.01


def test_a_very_long_document_does_not_spoil_its_source(spark):
    # Source "b" holds one document as long as all its others together.
    rows = [(i, "ab"[i % 2], 10 + i % 90) for i in range(4000)] + [(9001, "b", 109_000), (9002, "c", 50_000)]
    rows += [(10_000 + i, "c", 20) for i in range(500)]
    misses = _misses(spark.createDataFrame(rows, "doc_id long, source string, size long"))
    assert misses["a"] < 0.001 and misses["b"] < 0.001 and misses["c"] < 0.5
