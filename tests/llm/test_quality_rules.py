"""Tests for text metrics, the default quality rules and rule ordering in the cascade."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from scrimlake.llm.corpus import read_table
from scrimlake.llm.quality_rules import (
    apply_rules,
    order_rules,
    plan_cascade,
    text_metrics,
)
from scrimlake.llm.queries import rule_verdicts
from tests.comparing import assert_matches_sql, assert_same_rows, rows_of
from tests.llm import corpora as c


def reference_quality_metrics(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.encode().split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_text_metrics_match_reference(spark):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(["a ", "b ", "#\n", "A\t"], k=n)) for n in range(60)
    ]
    rows = [
        *c.EDGE_CASE_ROWS,
        *enumerate([*random_texts, "a a a", "a a a a", "a b c x a b c"], 100),
    ]
    metrics_df = c.documents(spark, rows).withColumns(text_metrics()).drop("text")
    assert_same_rows(
        rows_of(metrics_df),
        [(doc_id, *reference_quality_metrics(text)) for doc_id, text in rows],
    )


def test_each_default_rule_rejects_its_target_defect(spark):
    # Each rejected text is clean prose with one deliberately injected defect.
    words = c.generate_text(200, 1).split()
    texts = {
        None: " ".join(words),
        "too_short": " ".join(words[:49]),
        "repeated_phrases": " ".join(words + words[:70]),
        "symbols": " | ".join(words),
        "odd_word_length": " ".join(word * 5 for word in words),
        "duplicate_lines": " ".join(words) + "\nmenu" * 9,
        "capitals": " ".join(words).upper(),
        "exclamations": "! ".join(words),
        "broken_encoding": " ".join(words).replace("a", "\ufffd"),
    }
    result_df = apply_rules(c.documents(spark, enumerate(texts.values()))).drop("text")
    assert_same_rows(
        rows_of(result_df),
        [(doc_id, rule, rule is None) for doc_id, rule in enumerate(texts)],
    )


def test_rules_are_ordered_by_marginal_rejections_per_second():
    cost_seconds = {"slow": 9.0, "twin": 1.5, "idle": 0.5, "cheap": 1.0, "other": 2.0}
    outcomes = {("slow", "cheap", "twin"): 40, ("slow",): 20, ("other",): 10, (): 30}
    cascade = order_rules(
        cost_seconds, {frozenset(failed): n for failed, n in outcomes.items()}
    )
    assert [step.name for step in cascade] == ["cheap", "other", "slow", "idle", "twin"]
    assert [step.rejection_rate for step in cascade] == [0.4, 10 / 60, 0.4, 0, 0]


def test_cheaper_of_two_equivalent_rules_runs_first(spark):
    docs_df = c.documents(spark, [(doc_id, "text") for doc_id in range(40)])
    expensive_expr = F.size(
        F.transform(F.sequence("doc_id", F.lit(80_000)), lambda n: F.md5(F.hex(n)))
    )
    rules = {
        "costly": (expensive_expr > 0) & (F.col("doc_id") < 20),
        "cheap": F.col("doc_id") < 20,
    }
    assert [step.name for step in plan_cascade(docs_df, rules, 100)] == [
        "cheap",
        "costly",
    ]


def test_cascade_short_circuits_after_first_rejection(spark):
    docs_df = c.documents(spark, [(doc_id, "text") for doc_id in range(2000)])
    raising_rule = F.when(F.col("doc_id") == 7, F.raise_error("evaluated")).otherwise(
        False
    )
    result_df = apply_rules(
        docs_df, {"trap": raising_rule, "odd": F.col("doc_id") % 2 == 1}, sample_rows=20
    )
    assert rows_of(result_df.groupBy("rejected_by").count()) == [
        ("odd", 1000),
        (None, 1000),
    ]


def test_rules_evaluate_all_edge_case_rows(spark):
    result_df = apply_rules(c.edge_case_documents(spark))
    expected = [
        (doc_id, 50 <= reference_quality_metrics(text)[0] != 400)
        for doc_id, text in c.EDGE_CASE_ROWS
    ]
    assert_same_rows(rows_of(result_df.select("doc_id", "kept")), expected)
    c.assert_other_columns_preserved(result_df, "kept", "rejected_by")


def test_handles_empty_input_and_empty_rule_set(spark):
    assert apply_rules(c.documents(spark, [])).isEmpty()
    assert rows_of(apply_rules(c.documents(spark, [(1, None)]), {})) == [
        (1, None, None, True)
    ]


def test_filters_sample_corpus_without_python_udfs(spark, medium_dir, capsys):
    result_df = rule_verdicts(spark, medium_dir)
    result_df.explain()
    assert "Python" not in capsys.readouterr().out
    assert assert_matches_sql(result_df, rule_verdicts, medium_dir) == 1000
    labelled_df = read_table(spark, medium_dir, "labels").join(result_df, "doc_id")
    labelled_df = labelled_df.filter("NOT base_failed")
    pass_rates = dict(
        labelled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] >= 0.99 and pass_rates[0] <= 0.05
