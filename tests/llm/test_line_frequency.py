"""Quality measures and common lines against plain Python."""

import collections
import random
import re

from newsflow.llm.line_frequency import judge_quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _measures(text):
    words = WORD.findall(text or "")
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    seen = collections.Counter(runs)
    repeated = {i + k for i, run in enumerate(runs) if seen[run] > 1 for k in range(5)}
    lines, dup = set(), 0
    for line in (text or "").split("\n"):
        if WORD.search(line):
            dup += line in lines
            lines.add(line)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), dup, len(repeated)


def _plain(line):
    return re.sub(r"[\x20\x09\x0B-\x0D]+", " ", line.lower()).strip(" ")


def _frame(spark, rows):
    return spark.createDataFrame([(i, h, t, 1, "x") for i, (h, t) in enumerate(rows)], "doc_id long, host string, text string, removed int, digest string")


def test_measures_of_odd_and_random_texts(spark, odd_texts):
    rng = random.Random(2)
    texts = odd_texts + ["".join(rng.choice("ab ab ab \n\t#é<") for _ in range(rng.randrange(120))) for _ in range(150)]
    texts += ["a b c d e f a b c d e", "a a a a a a", "x\n x\nx\n\n\n", "1 2 3 4 5 1 2 3 4 5 1 2 3 4 5 6"]
    rows = {r.doc_id: r for r in judge_quality(_frame(spark, [("h", t) for t in texts])).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        r, expected = rows[i], _measures(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected, text
        assert r.base_failed == (expected[0] < 10 or 100 * expected[4] > 20 * expected[0])
        assert not (r.base_failed and r.kept)


def test_common_lines_go_and_depleted_documents_are_rejected(spark):
    rng = random.Random(5)
    own = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    menu = "Home  |  News | About us and everything that we do here"
    # Six pages of one site share a menu; on the other site three do, which is within the limit.
    rows = [("a", f"{own(20)}\n{menu}\n\n{own(5)}") for _ in range(5)] + [("a", f"{menu.upper()}\n{own(3)}")]
    rows += [("b", f"{menu}\n{own(3)}") for _ in range(3)]
    # Eight copies of one text are one document, and so are rows without a host.
    rows += [("c", f"{own(30)}\n{own(3)}")] * 8 + [(None, f"{own(12)}\n{own(3)}"), (None, None), ("a", "")]
    got = {r.doc_id: r for r in judge_quality(_frame(spark, rows), most_documents=4).collect()}
    texts = collections.defaultdict(set)
    for host, text in rows:
        for line in (text or "").split("\n"):
            texts[host, _plain(line)].add(text)
    for i, (host, text) in enumerate(rows):
        kept = [line for line in (text or "").split("\n") if not _plain(line) or len(texts[host, _plain(line)]) <= 4]
        assert got[i].clean_text == "\n".join(kept)
    assert [i for i in sorted(got) if not got[i].kept] == [5, 18, 19]
    assert all(r.clean_text == (rows[r.doc_id][1] or "") for r in judge_quality(_frame(spark, rows), most_documents=4, most_share=1.0).collect())
    assert judge_quality(_frame(spark, rows).limit(0)).collect() == []
