"""Heuristic quality rules, run as a cascade that short-circuits on a document's first failure.

Each rule's cost and rejection rate are measured on a sample. Rules with the most rejections per
second run first, so expensive rules see few low-quality documents. The order affects runtime and
which failure is reported, never whether a document is kept. All rules are Spark SQL expressions.
"""

import logging
import time
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scrimlake.llm.corpus import bounded_sample, let, sanitized_text

log = logging.getLogger(__name__)

# Maps each rule name to its rejection condition.
Rules = Mapping[str, Column]

SAMPLE_ROWS = 2000

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_WHITESPACE = " \t\n\v\f\r"
_SYMBOLS = "#*$%&|<>"
_REPEAT_NGRAM_SIZE = 3
# Timing differences between jobs below this threshold are noise.
_MIN_RULE_SECONDS = 0.005


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's runtime on the sample and its rejection rate among rows passing earlier rules."""

    name: str
    seconds: float
    rejection_rate: float


def text_metrics() -> dict[str, Column]:
    """Return the count expressions used by the standard rules. All are 0 for null or empty text.

    Words are separated by ASCII whitespace. `word_chars` counts their code points. `n_dup_lines`
    counts non-blank lines that duplicate an earlier line, and `n_repeat_words` counts words covered
    by a trigram that occurs more than once in the text.
    """
    text = sanitized_text()
    words = F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))
    metrics = {
        "n_words": F.size(words),
        "word_chars": F.length(text) - _count_chars(text, _WHITESPACE),
        "n_symbols": _count_chars(text, _SYMBOLS),
        "n_dup_lines": let(
            lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
        ),
        "n_repeat_words": let(words, _count_repeated_words),
    }
    return {name: metric.cast("long") for name, metric in metrics.items()}


def base_rules(metrics: Mapping[str, Column]) -> Rules:
    """Return the mandatory rules, which reject text that is under 50 words or mostly repetition."""
    return {
        "too_short": metrics["n_words"] < 50,
        "repeated_phrases": 2 * metrics["n_repeat_words"] > metrics["n_words"],
    }


def standard_rules(metrics: Mapping[str, Column] | None = None) -> Rules:
    """Return the base rules plus rules rejecting markup, excessive uppercase and other non-prose.

    By default each rule computes its own metrics, only when it is evaluated. Pass precomputed
    `text_metrics` columns if they are needed for every document anyway.
    """
    metrics = metrics or text_metrics()
    text = sanitized_text()
    word_count = metrics["n_words"]
    uppercase_count = F.regexp_count(text, F.lit(r"\p{Lu}"))
    return {
        **base_rules(metrics),
        "symbols": 10 * metrics["n_symbols"] > word_count,
        "odd_word_length": ~F.try_divide(metrics["word_chars"], word_count).between(
            2, 15
        ),
        "duplicate_lines": 2 * metrics["n_dup_lines"] > _count_chars(text, "\n") + 1,
        "capitals": 2 * uppercase_count > metrics["word_chars"],
        "exclamations": 4 * _count_chars(text, "!") > word_count,
        "broken_encoding": 100 * _count_chars(text, "\ufffd") > F.length(text),
    }


def apply_rules(
    docs: DataFrame, rules: Rules | None = None, sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Add `kept` and `rejected_by`, the first rule in the cascade that the document fails.

    Rules see the full text regardless of length, and a null result does not reject. The standard
    rules treat null and empty texts as too short. All rows are returned, including duplicates, and
    empty input gives empty output. Other columns pass through unchanged; existing `kept` and
    `rejected_by` columns are replaced. Rules that tie keep their input order.
    """
    rules = standard_rules() if rules is None else rules
    cascade = plan_cascade(docs, rules, sample_rows)
    log.info("Quality rules run in this order: %s", cascade)
    failures = [F.when(rules[step.name], step.name) for step in cascade]
    first_failure = F.coalesce(*failures, F.lit(None).cast("string"))
    return docs.withColumn("rejected_by", first_failure).withColumn(
        "kept", F.isnull("rejected_by")
    )


def plan_cascade(docs: DataFrame, rules: Rules, sample_rows: int) -> list[RuleEstimate]:
    """Profile the rules on up to `sample_rows` documents and return them in execution order."""
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    sample = (
        bounded_sample(docs, sample_rows).repartition(min(parallelism, 4)).persist()
    )
    try:
        failed = F.array_compact(
            F.array(*(F.when(rule, name) for name, rule in rules.items()))
        )
        failure_counts = (
            sample.select(failed.alias("failed")).groupBy("failed").count().collect()
        )
        scan_seconds = _time_condition(sample, F.octet_length("text") > 0)
        rule_seconds = {
            name: _time_condition(sample, rule) - scan_seconds
            for name, rule in rules.items()
        }
    finally:
        sample.unpersist()
    return order_rules(
        rule_seconds, {frozenset(names): count for names, count in failure_counts}
    )


def order_rules(
    rule_seconds: Mapping[str, float], failure_counts: Mapping[frozenset[str], int]
) -> list[RuleEstimate]:
    """Greedily order the rules by how many remaining documents they reject per second.

    `failure_counts` maps each set of failed rules to a document count, so documents rejected by an
    earlier rule do not count towards later ones. Ties go to the cheaper rule.
    """
    costs = {name: max(cost, _MIN_RULE_SECONDS) for name, cost in rule_seconds.items()}
    cascade = []
    while costs:
        remaining = max(sum(failure_counts.values()), 1)
        rates = {
            name: sum(
                count for failed, count in failure_counts.items() if name in failed
            )
            / remaining
            for name in costs
        }
        best = max(costs, key=lambda name: (rates[name] / costs[name], -costs[name]))
        cascade.append(RuleEstimate(best, costs.pop(best), rates[best]))
        failure_counts = {
            failed: count
            for failed, count in failure_counts.items()
            if best not in failed
        }
    return cascade


def _time_condition(sample: DataFrame, condition: Column) -> float:
    start_time = time.perf_counter()
    sample.select(condition.alias("failed")).write.format("noop").mode(
        "overwrite"
    ).save()
    return time.perf_counter() - start_time


def _count_chars(text: Column, characters: str) -> Column:
    char_class = "".join(f"\\x{{{ord(character):X}}}" for character in characters)
    return F.regexp_count(text, F.lit(f"[{char_class}]")).cast("long")


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams, sorting to find duplicates in O(n log n)."""
    positions = F.sequence(F.lit(0), F.size(words) - _REPEAT_NGRAM_SIZE)

    def build_ngram(position: Column) -> Column:
        phrase = F.concat_ws(
            " ", *(words[position + offset] for offset in range(_REPEAT_NGRAM_SIZE))
        )
        return F.struct(phrase.alias("phrase"), position.alias("place"))

    def find_repeated_positions(ngrams: Column) -> Column:
        def has_duplicate(ngram: Column, index: Column) -> Column:
            prev_phrase, next_phrase = (
                F.get(ngrams, index + offset)["phrase"] for offset in (-1, 1)
            )
            return (ngram["phrase"] == prev_phrase) | (ngram["phrase"] == next_phrase)

        return F.sort_array(F.filter(ngrams, has_duplicate)["place"])

    def count_covered_words(starts: Column) -> Column:
        def count_newly_covered(start: Column, index: Column) -> Column:
            return F.least(start - F.get(starts, index - 1), F.lit(_REPEAT_NGRAM_SIZE))

        return F.aggregate(
            F.transform(starts, count_newly_covered), F.lit(0), lambda acc, x: acc + x
        )

    starts = let(
        F.sort_array(F.transform(positions, build_ngram)), find_repeated_positions
    )
    return F.when(
        F.size(words) > _REPEAT_NGRAM_SIZE, let(starts, count_covered_words)
    ).otherwise(0)
