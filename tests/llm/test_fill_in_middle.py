"""Rearranged documents against the same cuts made on Python strings."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from newsflow.llm.fill_in_middle import WideCharacters, fill_in_middle, original_text


def _expected(doc_id, text, unit, share=100, suffix_first=50):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text) if unit == "line" else list(text)
    digest = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= share:
        return len(units), "plain", None, None, text
    low, high = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = ("".join(units[a:b]) for a, b in ((0, low), (low, high), (high, None)))
    if h[3] % 100 < suffix_first:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def _texts():
    rng = random.Random(4)
    letters = "ab <>SPM\n\n.éß漢字🙂\r \x00"
    return ["".join(rng.choice(letters) for _ in range(rng.randrange(60))) for _ in range(150)] + ["\n", "\n\n", "no end", "<P", "S>", "held <M> marker"]


@pytest.mark.parametrize("unit", ["line", "character"])
def test_cuts_equal_those_of_strings_and_can_be_undone(docs, odd_texts, unit):
    texts = odd_texts + _texts()
    made = fill_in_middle(docs(texts), unit).withColumn("back", original_text(F.col("form"), F.col("output")))
    rows = made.collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert tuple(r)[1:6] == _expected(r.doc_id, texts[r.doc_id], unit)
        assert r.back == (texts[r.doc_id] or "")
    assert {r.form for r in rows} == {"plain", "psm", "spm"}


def test_shares_of_forms(docs):
    texts = [f"line\n{i}\nend" for i in range(300)]
    forms = [r.form for r in fill_in_middle(docs(texts), share=40, suffix_first=0).collect()]
    assert forms == [_expected(i, t, "line", 40, 0)[1] for i, t in enumerate(texts)]
    assert 80 < forms.count("psm") < 160 and "spm" not in forms


def test_large_ids_survive_null_ones_and_repeated_rows_agree(spark):
    rows = [(2**60 + 1, "a\nb\nc\nd"), (None, "a\nb"), (2**60 + 1, "a\nb\nc\nd")]
    got = fill_in_middle(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(str(r.doc_id) for r in got) == [str(2**60 + 1)] * 2 + ["None"]
    assert len({r.output for r in got if r.doc_id}) == 1
    assert fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_places_convert_both_ways():
    text = "aé漢🙂z\n" * 3 + "plain"
    wide = WideCharacters.of(np.frombuffer(text.encode(), np.uint8))
    for k in range(len(text) + 1):
        cut = len(text[:k].encode())
        assert wide.bytes(k) == cut and wide.characters(cut) == k


def test_markers_that_could_arise_by_chance_are_refused(docs):
    with pytest.raises(ValueError):
        fill_in_middle(docs(["x"]), markers=("aba", "<S>", "<M>"))
