"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers.

Patterns match the standard formats. A character-level LSTM-CRF scans each text in full and adds
what they miss, such as 'name [at] host [dot] org', a number without a country code, or two adjacent
numbers.
"""

from collections.abc import Callable
from functools import partial
from itertools import filterfalse

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrimlake.llm.corpus import bounded_sample, sanitized_text
from scrimlake.llm.pii_examples import generate_synthetic_examples
from scrimlake.llm.pii_patterns import (
    PII_KINDS,
    find_cards_in_number_runs,
    extract_digits,
    luhn_remainder,
    find_pattern_spans,
)
from scrimlake.llm.span_tagger import Span, SpanTagger, train_tagger
from scrimlake.llm.tasks import annotate
from scrimlake.llm.texts import Texts

MAX_TRAINING_ROWS = 6000
HIDDEN_SIZE = 12
TRAINING_STEPS = 600

_PASSAGE_CHARS = 160
_SPANS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint>>"


def fit_pii_tagger(
    docs: DataFrame,
    labelled: DataFrame | None = None,
    max_rows: int = MAX_TRAINING_ROWS,
    hidden_size: int = HIDDEN_SIZE,
    steps: int = TRAINING_STEPS,
) -> SpanTagger:
    """Train on short passages from at most `max_rows` documents, with synthetic PII injected.

    `labelled` adds up to `max_rows` manually annotated passages, each a `text` and its `spans` of
    `kind`, `start` and `end`. Any kind is allowed. If there are no documents, the synthetic values
    are injected into randomly generated text.
    """

    def extract_passage(df: DataFrame) -> DataFrame:
        max_start = F.greatest(F.length(sanitized_text()) - _PASSAGE_CHARS, F.lit(1))
        start = (F.pmod(F.xxhash64("text"), max_start) + 1).cast("int")
        return df.withColumn(
            "text", F.substr(sanitized_text(), start, F.lit(_PASSAGE_CHARS))
        )

    passages = bounded_sample(
        docs.select("doc_id", "text"), max_rows, extract_passage
    ).collect()
    examples = generate_synthetic_examples(
        [row.text for row in passages if row.text], max_rows
    )
    if labelled is not None:
        annotated = labelled.select("text", F.col("spans").cast(_SPANS_SCHEMA)).dropna()
        examples += bounded_sample(annotated, max_rows, key=("text",)).collect()
    return train_tagger(examples, hidden_size, steps)


def find_pii(docs: DataFrame, tagger: SpanTagger) -> DataFrame:
    """Add `base_spans` (pattern matches), `spans` (pattern and tagger matches) and `redacted_text`.

    A span has a `kind`, a `start` and an exclusive `end`, in code points. Spans are sorted by kind
    and start. All base spans are kept; a tagger span is added if it overlaps none of them and
    passes validation for its kind. A card number tagged together with adjacent digits, such as an
    expiry date, is split from them. Redaction replaces each span with its kind, such as '[EMAIL]'.
    Overlapping spans share one placeholder, taken from the earliest span, or the longest on a tie.

    Null and empty texts have no spans and are left unchanged. Texts are scanned in full, regardless
    of length. All rows are kept, including duplicates, and empty input gives empty output. Other
    columns pass through, including nulls, and the new columns overwrite any with the same name.
    """
    schema = f"base_spans {_SPANS_SCHEMA}, spans {_SPANS_SCHEMA}, redacted_text string"
    annotated = annotate(docs, schema, partial(_detect_and_redact, tagger))
    return annotated.withColumn("redacted_text", F.coalesce("redacted_text", "text"))


def _detect_and_redact(tagger: SpanTagger, texts: Texts) -> tuple:
    kind_order = {
        kind: i for i, kind in enumerate(dict.fromkeys((*PII_KINDS, *tagger.kinds)))
    }
    rows = []
    for encoded, tagger_spans in zip(texts, tagger.find(texts)):
        text = encoded.decode()
        base_spans = find_pattern_spans(text)
        spans = base_spans + _get_additional_spans(text, base_spans, tagger_spans)
        spans.sort(key=lambda span: (kind_order[span.kind], span.start))
        rows.append((base_spans, spans, _redact(text, spans) if spans else None))
    return tuple(map(list, zip(*rows)))


def _get_additional_spans(
    text: str, base_spans: list[Span], tagger_spans: list[Span]
) -> list[Span]:
    """Return valid tagger spans outside the base spans, using the Luhn check to delimit cards."""
    if not tagger_spans:
        return []
    overlaps_base = _make_overlap_predicate(text, base_spans)
    overlaps_card = _make_overlap_predicate(
        text, [span for span in tagger_spans if span.kind == "card"]
    )
    cards = [
        span
        for span in find_cards_in_number_runs(text)
        if overlaps_card(span) and not overlaps_base(span)
    ]
    candidates = filterfalse(
        _make_overlap_predicate(text, base_spans + cards), tagger_spans
    )
    return cards + [
        span
        for span in candidates
        if _is_plausible(span.kind, text[span.start : span.end])
    ]


def _make_overlap_predicate(text: str, spans: list[Span]) -> Callable[[Span], bool]:
    covered = bytearray(len(text))
    for _, start, end in spans:
        covered[start:end] = b"\1" * (end - start)
    return lambda span: 1 in covered[span.start : span.end]


def _is_plausible(kind: str, value: str) -> bool:
    """Validate a tagged value. False positives are inevitable at scale and corrupt clean text."""
    digits = extract_digits(value)
    match kind:
        case "email":
            return any(separator in value[1:-3] for separator in ("@", "[at]", "(at)"))
        case "ip":
            return len(digits) >= 4 and (value.count(".") == 3 or value.count(":") >= 3)
        case "card":
            return 13 <= len(digits) <= 19 and luhn_remainder(digits) == 0
        case "phone":
            return 9 <= len(digits) <= 15 and not any(map(str.isalpha, value))
    return True


def _redact(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
