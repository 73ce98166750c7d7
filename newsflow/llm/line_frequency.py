"""Quality of documents: measures of a text by itself, and lines that a site repeats everywhere.

Menus, banners and notices are lines that many different documents of one host share. Lines
are compared by the hash of a normalised form; those in more different texts of a host than
its limit are taken out, and a document that loses most of its text that way is rejected.
Copies of a text count once, so a text isn't rejected for being published twice.

Everything is DataFrame functions. A text is measured inside its row; only its lines, as
hashes, are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.llm.tables import stored
from newsflow.sources.tables import read_table

SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5  # words
LEAST_WORDS = 10
MOST_REPEATED = 20  # percent of words in repeated windows
# A line may be in so many of a host's texts, or in this share of them if that is more.
MOST_DOCUMENTS, MOST_SHARE = 20, 0.001
LEAST_LEFT = 0.5  # share of a text's characters


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` worked out once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """How many of the ``words`` lie in a run of ``window`` words that the text holds twice or more."""

    def covered(starts: Column) -> Column:
        # Runs of one length: each adds what lies before the start of the next one.
        steps = F.zip_with(starts, F.slice(starts, 2, F.greatest(F.size(starts), F.lit(1))), lambda a, b: F.least(F.coalesce(b - a, F.lit(window)), F.lit(window)))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def repeats(runs: Column) -> Column:
        # In order of hash, a repeated run stands beside an equal one.
        same = lambda run, i: (F.get(runs, i)["run"] == run["run"])
        alike = F.filter(runs, lambda run, i: F.coalesce(same(run, i + 1), F.lit(False)) | F.coalesce(same(run, i - 1), F.lit(False)))
        return _let(F.sort_array(F.transform(alike, lambda run: run["at"])), covered)

    def counted(runs: Column) -> Column:
        ranked = F.sort_array(F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(runs)) == F.size(runs), 0).otherwise(_let(ranked, repeats))

    def runs_of(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - window)
        runs = F.transform(starts, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(window)]))
        return F.when(F.size(hashes) < window, 0).otherwise(_let(runs, counted))

    return _let(F.transform(words, lambda word: F.xxhash64(word)), runs_of).cast("long")


def text_measures(text: Column) -> dict[str, Column]:
    """Counts that judge a text by itself: ``words`` (``n`` and those ``repeated``), ``word_chars, n_symbols, n_dup_lines``.

    Words are runs of anything but ASCII white space. A duplicate line holds a word and equals an earlier line.
    """
    without = lambda characters: F.length(F.translate(text, characters, ""))
    words = F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))
    lines = F.filter(F.split(text, "\n"), lambda line: F.ltrim(line, F.lit(SPACE)) != "")
    return {
        "words": _let(words, lambda w: F.struct(F.size(w).cast("long").alias("n"), repeated_words(w).alias("repeated"))),
        "word_chars": without(SPACE).cast("long"),
        "n_symbols": (F.length(text) - without(SYMBOLS)).cast("long"),
        "n_dup_lines": _let(F.transform(lines, lambda line: F.xxhash64(line)), lambda h: F.size(h) - F.size(F.array_distinct(h))).cast("long"),
    }


def _lines(docs: DataFrame) -> DataFrame:
    """Every line of ``docs`` (``host, text``) that isn't blank: ``host, digest`` of its text, ``at, line`` (hash), ``size``."""
    plain = F.regexp_replace(F.lower("text"), r"[\x20\x09\x0B-\x0D]+", " ")
    return (
        docs.select("host", F.unhex(F.md5("text")).alias("digest"), F.posexplode(F.split(plain, "\n")).alias("at", "words"))
        .select("host", "digest", "at", F.trim("words").alias("words"))
        .where("words != ''")
        .select("host", "digest", "at", F.xxhash64("words").alias("line"), F.length("words").alias("size"))
    )


def common_lines(docs: DataFrame, most_documents: int = MOST_DOCUMENTS, most_share: float = MOST_SHARE) -> DataFrame:
    """Places of the lines that more than ``most_documents`` different texts of their host hold, and more than ``most_share`` of them.

    ``docs`` has ``host, text``. Returns one row per text with such lines: ``host, digest`` (MD5 of the text),
    ``places`` (numbers of the lines from 0, in order) and ``removed`` (their characters).
    """
    lines = stored(_lines(docs), "document-lines")
    common = lines.groupBy("host", "line").agg(F.count_distinct("digest").alias("documents")).where(F.col("documents") > most_documents)
    hosts = lines.groupBy("host").agg((most_share * F.count_distinct("digest")).alias("limit"))
    common = common.join(hosts, "host").where("documents > limit").select("host", "line")
    found = lines.join(common, ["host", "line"]).select("host", "digest", "at", "size").distinct()
    return found.groupBy("host", "digest").agg(F.sort_array(F.collect_list("at")).alias("places"), F.sum("size").alias("removed"))


def _without(text: Column, places: Column) -> Column:
    """The text without the lines at ``places``."""

    def kept(lines: Column) -> Column:
        before = F.concat(F.array(F.lit(-1)), places)
        after = F.concat(places, F.array(F.size(lines)))
        return F.array_join(F.flatten(F.zip_with(before, after, lambda a, b: F.slice(lines, a + 2, b - a - 1))), "\n")

    return _let(F.split(text, "\n"), kept)


def judge_quality(docs: DataFrame, most_documents: int = MOST_DOCUMENTS, most_share: float = MOST_SHARE, least_left: float = LEAST_LEFT) -> DataFrame:
    """Measures, verdict and cleaned text of every document (``doc_id, host, text``).

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept, left_share,
    clean_text``. A document fails the base rules with fewer than 10 words or with more than 20 percent of its words in
    repeated runs; it is also rejected when less than ``least_left`` of it is left without its host's common lines.

    Null text is empty and fails. Documents without a host are one host's. Repeated rows are judged alike.
    """
    docs = docs.select("doc_id", F.coalesce("host", F.lit("")).alias("host"), F.coalesce("text", F.lit("")).alias("text"))
    common = common_lines(docs, most_documents, most_share)
    measured = docs.withColumns(text_measures(F.col("text")) | {"digest": F.unhex(F.md5("text"))})
    judged = measured.join(common, ["host", "digest"], "left")
    n, repeated = F.col("words.n"), F.col("words.repeated")
    failed = (n < LEAST_WORDS) | (100 * repeated > MOST_REPEATED * n)
    left = F.when(F.col("removed").isNull(), 1.0).otherwise(F.greatest(F.lit(0.0), 1 - F.col("removed") / (F.col("word_chars") + n)))
    return judged.select(
        "doc_id", n.alias("n_words"), "word_chars", "n_symbols", "n_dup_lines", repeated.alias("n_repeat_words"),
        failed.alias("base_failed"), (~failed & (left >= least_left)).alias("kept"), left.alias("left_share"),
        F.when(F.col("places").isNull(), F.col("text")).otherwise(_without(F.col("text"), F.col("places"))).alias("clean_text"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict for every document of the table ``documents``, whose sources are the hosts."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", F.col("source").alias("host"), "text")
    return judge_quality(docs).drop("clean_text")
