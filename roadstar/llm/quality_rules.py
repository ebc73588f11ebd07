"""Quality rules for documents: a learned list of readable threshold rules over text statistics.

Every document gets counts over its whole text. Two fixed base rules reject
very short and very repetitive texts. The rest is learned from labelled
documents by sequential covering: a rule, a conjunction of thresholds that
describes low-quality documents, is grown on one part of the labelled rows,
pruned on the other, and the documents it covers are set aside before the next
rule is grown. The list becomes one ordered Spark conditional expression, so a
rejection can always be traced to the rule that caused it.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstar.llm.inputs import read_table, text_bytes

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_distinct_words", "n_capitals", "n_exclamations", "n_digits", "n_lines")
STATS_TYPE = "struct<" + ", ".join(f"{c}: bigint" for c in COUNTS) + ">"

SYMBOLS = b"#*$%&|<>"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
DIGITS = b"0123456789"
SPACES = b" \t\n\x0b\x0c\r"

#: Learned conditions compare these shares with thresholds. They work on Spark columns and on pandas alike.
FEATURES = {
    "mean_word_chars": lambda s: s["word_chars"] / (s["n_words"] + 1),
    "symbols_per_word": lambda s: s["n_symbols"] / (s["n_words"] + 1),
    "dup_line_share": lambda s: s["n_dup_lines"] / (s["n_lines"] + 1),
    "repeat_word_share": lambda s: s["n_repeat_words"] / (s["n_words"] + 1),
    "distinct_word_share": lambda s: s["n_distinct_words"] / (s["n_words"] + 1),
    "capital_share": lambda s: s["n_capitals"] / (s["word_chars"] + 1),
    "exclamations_per_word": lambda s: s["n_exclamations"] / (s["n_words"] + 1),
    "digit_share": lambda s: s["n_digits"] / (s["word_chars"] + 1),
    "n_words": lambda s: s["n_words"] / 1.0,
}


def _repeated_words(words: list[bytes]) -> int:
    """Words inside a 3-word window that occurs at least twice in the text."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    times, covered, end = Counter(windows), 0, 0
    for start, window in enumerate(windows):
        if times[window] > 1:
            covered += start + 3 - max(start, end)
            end = start + 3
    return covered


def count_text(text: bytes | None) -> tuple[int, ...]:
    """The COUNTS of one UTF-8 text; a null or empty text has zeros throughout."""
    text = text or b""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    inked = text.translate(None, SPACES)
    return (len(words), len(inked.decode("utf-8", "replace")),
            len(text) - len(text.translate(None, SYMBOLS)), len(lines) - len(set(lines)),
            _repeated_words(words), len(set(words)), len(text) - len(text.translate(None, CAPITALS)),
            text.count(b"!"), len(text) - len(text.translate(None, DIGITS)), len(lines))


def text_stats(text: str) -> Column:
    """The COUNTS of a text column as one struct."""
    def of(texts: pa.Array) -> pa.Array:
        rows = [count_text(text) for text in text_bytes(texts)]
        columns = zip(*rows) if rows else [[] for _ in COUNTS]
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], names=list(COUNTS))
    # As a nondeterministic expression the plan holds it once, however often its fields are used.
    return F.arrow_udf(of, STATS_TYPE).asNondeterministic()(text)


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, stats):
        value = FEATURES[self.feature](stats)
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.6g}"


def _covers(rule: list[Condition], stats: pd.DataFrame) -> np.ndarray:
    held = np.ones(len(stats), dtype=bool)
    for condition in rule:
        held &= condition.holds(stats).to_numpy()
    return held


def _best_condition(stats: pd.DataFrame, bad: np.ndarray, cuts: int) -> Condition | None:
    """The condition with the largest information gain for the bad rows, or None if none gains."""
    base, best, found = np.log2(bad.mean()), 1e-9, None
    for name, feature in FEATURES.items():
        values = feature(stats).to_numpy()
        edges = np.unique(np.quantile(values[bad], np.linspace(0, 1, cuts)))
        order = np.argsort(values, kind="stable")
        reached = np.searchsorted(values[order], edges, side="right")
        bad_below = np.concatenate([[0], np.cumsum(bad[order])])[reached]
        for above, hits, rows in ((False, bad_below, reached),
                                  (True, bad.sum() - bad_below, len(values) - reached)):
            with np.errstate(divide="ignore", invalid="ignore"):
                gain = np.where(hits > 0, hits * (np.log2(hits / np.maximum(rows, 1)) - base), -np.inf)
            if gain.max(initial=-np.inf) > best:
                best, found = gain.max(), Condition(name, above, float(edges[gain.argmax()]))
    return found


def _pruned(rule: list[Condition], stats: pd.DataFrame, bad: np.ndarray) -> tuple[list[Condition], float]:
    """The beginning of the rule that does best on rows it was not grown on, and its precision there."""
    best, worth, precision = rule, -np.inf, 0.0
    for length in range(1, len(rule) + 1):
        held = _covers(rule[:length], stats)
        hits, wrong = (held & bad).sum(), (held & ~bad).sum()
        value = (hits - wrong) / (hits + wrong) if hits + wrong else -np.inf
        if value > worth:
            best, worth, precision = rule[:length], value, hits / (hits + wrong)
    return best, precision


def learn_rules(labelled: pd.DataFrame, min_precision: float = 0.9, cuts: int = 64,
                seed: int = 0) -> list[list[Condition]]:
    """Ordered rules that reject low-quality documents, from rows of COUNTS and `quality` (0 is low).

    Two thirds of the rows grow rules, the rest prunes them. A rule that is
    right for less than `min_precision` of the held-back rows it covers ends
    the search, as does running out of low-quality rows. Rows without a
    quality are ignored; with one class only there are no rules.
    """
    labelled = labelled[labelled["quality"].notna()].reset_index(drop=True)
    bad = labelled["quality"].to_numpy(dtype=float) == 0
    growing = np.random.default_rng(seed).random(len(labelled)) < 2 / 3
    left, rules = np.ones(len(labelled), dtype=bool), []
    while (left & growing & bad).any() and (left & growing & ~bad).any():
        rows = left & growing
        rule: list[Condition] = []
        while (rows & ~bad).any():
            condition = _best_condition(labelled[rows], bad[rows], cuts)
            if condition is None:
                break
            rule.append(condition)
            rows &= condition.holds(labelled).to_numpy()
        held_back = left & ~growing
        rule, precision = _pruned(rule, labelled[held_back], bad[held_back])
        if not rule or precision < min_precision:
            break
        rules.append(rule)
        left &= ~_covers(rule, labelled)
    return rules


def fit_quality_rules(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000) -> list[list[Condition]]:
    """Rules learned from at most `max_labelled` labelled documents, chosen by a hash of their id.

    The chosen labels are the only rows broadcast or brought to the driver.
    Documents that the base rules reject teach nothing and are left out.
    """
    chosen = (labels.where("doc_id is not null and quality is not null").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(max_labelled))
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("quality", text_stats("text").alias("stats")).select("quality", "stats.*"))
    return learn_rules(rows.where(~base_failed(F.col)).toPandas())


def base_failed(column) -> Column:
    """Fewer than 50 words, or more than half of them inside repeated 3-word windows."""
    return (column("n_words") < 50) | (100 * column("n_repeat_words") > 50 * column("n_words"))


def rejecting_rule(rules: list[list[Condition]], stats: dict[str, Column]) -> Column:
    """The number (from 1) of the first rule that rejects the document, or null: one conditional expression."""
    verdict = None
    for number, rule in enumerate(rules, 1):
        held = F.lit(True)
        for condition in rule:
            held = held & condition.holds(stats)
        verdict = F.when(held, F.lit(number)) if verdict is None else verdict.when(held, F.lit(number))
    return F.lit(None).cast("int") if verdict is None else verdict


def judge_documents(docs: DataFrame, rules: list[list[Condition]]) -> DataFrame:
    """The documents with a struct `judged`: their COUNTS, `base_failed`, `rule` and `kept`.

    A null or empty text counts as one without words, which the base rules
    reject. Other columns stay as they are, whatever they hold; repeated rows
    are judged alike.
    """
    counted = docs.withColumn("judged", text_stats("text"))
    stats = {name: F.col("judged")[name] for name in COUNTS}
    failed, rule = base_failed(stats.get), rejecting_rule(rules, stats)
    return counted.withColumn("judged", F.struct(
        *[stats[name].alias(name) for name in COUNTS], failed.alias("base_failed"), rule.alias("rule"),
        (~failed & rule.isNull()).alias("kept")))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and verdict for every document, by rules learned from the labelled ones."""
    docs = read_table(spark, source_dir, "documents")
    rules = fit_quality_rules(docs, read_table(spark, source_dir, "labels"))
    return judge_documents(docs.select("doc_id", "text"), rules).select("doc_id", "judged.*")
