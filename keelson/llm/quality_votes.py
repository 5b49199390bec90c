"""Document quality from rules that vote, weighted by how reliable they prove to be.

Each rule looks at one property of a text and votes for good, for bad, or abstains. No
rule decides alone: expectation-maximisation estimates, from the patterns in which
rules agree over all documents, how often each rule votes which way on good and on bad
text. A document is kept if its votes make good quality more likely than not.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.storage import stored
from keelson.tables import table

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"

#: Rule name: what to look at, the range in which it votes good (none: it never does), and outside which range it votes bad.
RULES: dict[str, tuple[str, tuple[float, float] | None, tuple[float, float]]] = {
    "common_words": ("try_divide(n_common_words, n_words)", (0.08, 1), (0.02, 1)),
    "word_length": ("try_divide(word_chars, n_words)", None, (2, 14)),
    "symbols": ("try_divide(n_symbols, n_words)", None, (0, 0.1)),
    "repeated_lines": ("try_divide(n_dup_lines, n_lines)", None, (0, 0.3)),
    "repeated_words": ("try_divide(n_repeat_words, n_words)", None, (0, 0.3)),
    "shouting": ("try_divide(n_capitals + n_exclamations, word_chars)", None, (0, 0.3)),
}
#: Frequent function words of English, German, French and Spanish.
COMMON_WORDS = (
    "the of and to in is that for it was as with be by on are this from at or an "
    "der die und das den von zu mit ein ist nicht auf des im für als auch "
    "de la le et les des un une que qui dans pour du par sur pas est au "
    "el los las en y por con una se del al lo como para su"
).split()


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once per row, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def _repeated_window_words(words: Column) -> Column:
    """Words that lie in a three-word window whose words occur again in the text."""
    windows = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))), lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2))
    )

    def covered(hashes: Column) -> Column:
        ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = lambda s: F.filter(s, lambda x, k: F.coalesce(F.get(s, k - 1)["h"] == x["h"], F.lit(False)) | F.coalesce(F.get(s, k + 1)["h"] == x["h"], F.lit(False)))
        starts = F.array_sort(F.transform(_let(ordered, twice), lambda x: x["i"]))
        gaps = lambda s: F.transform(s, lambda x, k: F.least(F.coalesce(F.get(s, k + 1) - x, F.lit(3)), F.lit(3)))
        return F.aggregate(_let(starts, gaps), F.lit(0), lambda total, gap: total + gap)

    return _let(windows, lambda hashes: F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(covered(hashes)))


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and counts of words, characters, symbols, lines and repeats in the whole ``text``.

    A NULL text has no words, lines or symbols.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    count = lambda pattern: F.length("text") - F.length(F.translate("text", pattern, ""))
    words = docs.select(F.col("doc_id").cast("long"), text.alias("text"))
    return words.select(
        "doc_id",
        F.col("text"),
        F.regexp_extract_all("text", F.lit(WORD), F.lit(0)).alias("words"),
        _let(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("different"))).alias("lines"),
    ).select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        count(" \t\n\x0b\x0c\r").alias("_spaces"),
        F.length("text").alias("_chars"),
        count(SYMBOLS).cast("long").alias("n_symbols"),
        (F.col("lines.n") - F.col("lines.different")).cast("long").alias("n_dup_lines"),
        F.col("lines.n").cast("long").alias("n_lines"),
        _repeated_window_words(F.col("words")).cast("long").alias("n_repeat_words"),
        F.size(F.filter("words", lambda word: word.isin(*COMMON_WORDS))).cast("long").alias("n_common_words"),
        count("ABCDEFGHIJKLMNOPQRSTUVWXYZÄÖÜÉÈÊÀÂÇÎÔÛÑÍÓÚÁ").cast("long").alias("n_capitals"),
        count("!").cast("long").alias("n_exclamations"),
    ).withColumn("word_chars", (F.col("_chars") - F.col("_spaces")).cast("long")).drop("_chars", "_spaces")


def votes(statistics: DataFrame) -> DataFrame:
    """Adds one column per rule: 1 for good, 0 for bad, -1 for an abstention or an undefined share."""
    for name, (measure, good, (least, most)) in RULES.items():
        value = F.expr(measure)
        votes_good = value.between(*good) if good else F.lit(False)
        vote = F.when(votes_good, 1).when((value < least) | (value > most), 0).otherwise(-1)
        statistics = statistics.withColumn(f"vote_{name}", vote)
    return statistics


def estimate_reliability(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 100) -> tuple[float, list[dict[int, float]]]:
    """Prior log odds of good quality, and per rule the log odds that each vote adds.

    ``patterns`` holds each combination of votes with its number of documents; there
    are at most three to the power of the number of rules. Documents with a bad vote
    start as probably bad. No rule counts as worse than chance: a vote for bad never
    raises the odds, and a vote for good never lowers them. Each count is smoothed by one
    half.
    """
    good = [0.1 if 0 in vote else 0.9 for vote, _ in patterns]
    prior, weights = 0.0, [{} for _ in RULES]
    for _ in range(rounds):
        n_good = sum(g * n for g, (_, n) in zip(good, patterns)) + 0.5
        n_bad = sum((1 - g) * n for g, (_, n) in zip(good, patterns)) + 0.5
        prior = math.log(n_good / n_bad)
        for k in range(len(weights)):
            for value in (-1, 0, 1):
                with_good = sum(g * n for g, (vote, n) in zip(good, patterns) if vote[k] == value) + 0.5
                with_bad = sum((1 - g) * n for g, (vote, n) in zip(good, patterns) if vote[k] == value) + 0.5
                weights[k][value] = math.log(with_good / (n_good + 1)) - math.log(with_bad / (n_bad + 1))
            weights[k][0] = min(weights[k][0], 0.0)
            weights[k][1] = max(weights[k][1], 0.0)
        odds = [prior + sum(w[v] for w, v in zip(weights, vote)) for vote, _ in patterns]
        good = [1 / (1 + math.exp(-max(-50.0, min(50.0, x)))) for x in odds]
    return prior, weights


def judge_quality(docs: DataFrame) -> DataFrame:
    """Text statistics, votes and ``good_probability`` of every row of ``docs``.

    Rows with NULL or empty text have no words; rules on shares abstain for them. An
    empty table gives no rows.
    """
    voted = stored(votes(text_statistics(docs)), "quality-votes")
    names = [f"vote_{name}" for name in RULES]
    patterns = [(tuple(row[name] for name in names), row["count"]) for row in voted.groupBy(*names).count().orderBy(*names).collect()]
    prior, weights = estimate_reliability(patterns)
    odds = F.lit(prior)
    for name, weight in zip(names, weights):
        by_vote = F.lit(weight.get(-1, 0.0))
        for value in (0, 1):
            by_vote = F.when(F.col(name) == value, weight.get(value, 0.0)).otherwise(by_vote)
        odds = odds + by_vote
    return voted.withColumn("good_probability", 1 / (1 + F.exp(-odds)))


def document_quality(spark: SparkSession, folder: str, keep_from: float = 0.5) -> DataFrame:
    """Whether to keep each document: hard limits on length and repetition, then the rules' joint verdict."""
    judged = judge_quality(table(spark, folder, "documents"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (F.col("good_probability") >= keep_from)).alias("kept"), "good_probability",
    )
