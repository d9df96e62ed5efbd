"""Document quality by weak supervision.

Simple rules look at counts of a text and vote that it is good, vote that it is
bad, or abstain.  How often each rule is right is not known and no labels are
used: expectation-maximisation estimates the share of good documents and each
rule's accuracy from how the rules agree.  A document is judged by the posterior
probability that it is good, so that one failed rule does not drop it.
"""

from __future__ import annotations

from math import exp, log
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.session import checkpoint_root

#: White space that parts words.
SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"
WINDOW_WORDS = 8

#: For each rule, when it votes good and when it votes bad.
RULES = {
    "length": ("n_words >= 50", "n_words < 30"),
    "word_length": ("word_chars between 3 * n_words and 7 * n_words",
                    "word_chars < 2 * n_words or word_chars > 12 * n_words"),
    "symbols_by_word": ("100 * n_symbols <= n_words", "10 * n_symbols > n_words"),
    "symbols_by_letter": ("1000 * n_symbols <= word_chars", "50 * n_symbols > word_chars"),
    "lines": ("10 * n_dup_lines <= n_lines", "10 * n_dup_lines > 3 * n_lines"),
    "repetition": ("20 * n_repeat_words <= n_words", "5 * n_repeat_words > n_words"),
}

VOTES = (-1, 0, 1)

#: How often rules are thought to cast each vote on good and on bad documents
#: before any are seen.  This counts for some documents and a share of them all.
BELIEF = {True: {-1: 0.02, 0: 0.28, 1: 0.7}, False: {-1: 0.4, 0: 0.25, 1: 0.35}}
BELIEF_DOCUMENTS, BELIEF_SHARE = 20, 0.1


def text_counts(docs: DataFrame) -> DataFrame:
    """Counts of every text of ``docs`` (doc_id, text); a null text has none.

    Returns doc_id, n_words, word_chars (characters in words), n_symbols,
    n_lines (with a word), n_dup_lines (those that equal an earlier one) and
    n_repeat_words (words in eight-word windows that stand twice or more in the
    text, the first place included).  Windows are compared by 64-bit hash.
    """
    n = WINDOW_WORDS
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    # Each step is a column of its own, as a lambda evaluates what it holds for
    # every element.
    counted = docs.select("doc_id", text.alias("text")).select(
        "doc_id", F.filter(F.split("text", SPACE), lambda w: w != "").alias("words"),
        lines.alias("lines"), F.regexp_count("text", F.lit(SYMBOLS)).alias("n_symbols"))
    counted = counted.select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        F.char_length(F.concat_ws("", "words")).cast("long").alias("word_chars"),
        F.col("n_symbols").cast("long"), F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("codes"))
    window = lambda i: F.xxhash64(*[F.get("codes", i + k) for k in range(n)])
    counted = counted.withColumn("windows", F.when(
        F.size("codes") >= n, F.transform(F.sequence(F.lit(0), F.size("codes") - n), window)))
    # Only texts that repeat a window pay for ordering theirs.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    ordered = F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    counted = counted.withColumn("ordered", F.when(repeats, ordered)).drop("codes", "windows")
    twin = lambda i, step: F.coalesce(F.get("ordered", i + step)["h"] == F.get("ordered", i)["h"], F.lit(False))
    places = F.transform(F.col("ordered"), lambda x, i: F.when(twin(i, -1) | twin(i, 1), x["i"]))
    covered = F.aggregate(
        F.array_sort(F.array_compact(places)), F.struct(F.lit(0).alias("n"), F.lit(-n).alias("last")),
        lambda a, i: F.struct((a["n"] + F.least(F.lit(n), i - a["last"])).alias("n"), i.alias("last")))
    return counted.withColumn("n_repeat_words", F.coalesce(covered["n"], F.lit(0)).cast("long")).drop("ordered")


def votes(rules: dict[str, tuple[str, str]] = RULES) -> list[Column]:
    """1 where a rule votes good, -1 where it votes bad and 0 where it abstains."""
    return [F.when(F.expr(good), 1).when(F.expr(bad), -1).otherwise(0).alias(name)
            for name, (good, bad) in rules.items()]


class Accuracies(NamedTuple):
    """The share of good documents, and for each rule how often it casts each
    vote (-1, 0, 1) on good documents and on bad ones."""

    good: float
    on_good: list[dict[int, float]]
    on_bad: list[dict[int, float]]

    def weights(self) -> list[dict[int, float]]:
        """What each vote of each rule adds to the log odds of a good document."""
        return [{v: log(g[v] / b[v]) for v in VOTES} for g, b in zip(self.on_good, self.on_bad)]

    def prior(self) -> float:
        return log(self.good / (1 - self.good))


def estimate_accuracies(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 50) -> Accuracies:
    """Expectation-maximisation over vote patterns and their numbers of documents.

    A rule's votes are first believed as ``BELIEF`` says.  The belief keeps the
    weight of some documents, so that a rule that never votes stays harmless and
    good and bad do not change places.
    """
    believed = BELIEF_DOCUMENTS + BELIEF_SHARE * sum(n for _, n in patterns)
    rules = range(len(patterns[0][0]) if patterns else 0)
    found = Accuracies(0.8, [BELIEF[True]] * len(rules), [BELIEF[False]] * len(rules))
    for _ in range(rounds):
        weights = found.weights()
        sure = [1 / (1 + exp(-found.prior() - sum(w[v] for w, v in zip(weights, p)))) for p, _ in patterns]

        def shares(of_good: bool) -> list[dict[int, float]]:
            mass = [n * (s if of_good else 1 - s) for (_, n), s in zip(patterns, sure)]
            all_mass = believed + sum(mass)
            return [{v: (believed * BELIEF[of_good][v] + sum(
                m for (p, _), m in zip(patterns, mass) if p[r] == v)) / all_mass for v in VOTES} for r in rules]

        good = (8 + sum(n * s for (_, n), s in zip(patterns, sure))) / (10 + sum(n for _, n in patterns))
        found = Accuracies(good, shares(True), shares(False))
    return found


def judge_quality(docs: DataFrame, threshold: float = 0.5, rules: dict[str, tuple[str, str]] = RULES) -> DataFrame:
    """Judge every document of ``docs`` (doc_id, text).

    Adds to the counts ``base_failed`` (too short, or mostly repetition), the
    posterior probability ``p_good`` and ``kept``: not failed, and ``p_good`` at
    least ``threshold``.  Only the number of documents with each combination of
    votes reaches the driver, at most three to the power of the rules.
    """
    checkpoint_root(docs.sparkSession)
    counts = text_counts(docs).checkpoint()
    cast = counts.select(*votes(rules)).groupBy(*rules).count().collect()
    found = estimate_accuracies([(tuple(r)[:-1], r["count"]) for r in cast])
    odds = F.lit(found.prior())
    for vote, weight in zip(votes(rules), found.weights()):
        odds = odds + F.when(vote == 1, weight[1]).when(vote == -1, weight[-1]).otherwise(weight[0])
    p_good = 1 / (1 + F.exp(-odds))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return counts.select("*", failed.alias("base_failed"), p_good.alias("p_good")).withColumn(
        "kept", ~F.col("base_failed") & (F.col("p_good") >= threshold))
