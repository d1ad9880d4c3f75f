"""Generate synthetic training examples for the PII tagger from an unlabelled corpus.

Corpus passages are first labelled by pattern matching. Synthetic values are then inserted between
words, including formats that the patterns miss and non-PII lookalikes that serve as hard negatives.
"""

import re
import string
from collections.abc import Sequence
from itertools import cycle, islice
from random import Random

from scrimlake.llm.pii_patterns import (
    PII_KINDS,
    extract_digits,
    luhn_remainder,
    find_pattern_spans,
)
from scrimlake.llm.span_tagger import Example, Span

# Template placeholders: N is a digit, O an octet (0-255), X a hex digit, U an uppercase letter or
# digit, W a word, M an email local part and T a top-level domain. The None key holds non-PII.
_FORMATS = {
    "email": (
        "M@W.T",
        "M@W.W.T",
        "M@WN.W.T",
        "M [at] W [dot] T",
        "M(at)W.T",
        "M[at]W.T",
        "M @ W.T",
    ),
    "ip": (
        "O.O.O.O",
        "O.O.O.O",
        "O[.]O[.]O[.]O",
        "XXXX:XXX:XXXX::XXXX:XXX",
        "XXXX:XXXX:XX:X::XX",
    ),
    "card": (
        "NNNNNNNNNNNNNNNN",
        "NNNN NNNN NNNN NNNN",
        "NNNN-NNNN-NNNN-NNNN",
        "NNNN.NNNN.NNNN.NNNN",
        "NNNN NNNNNN NNNNN",
    ),
    "phone": (
        "+N (NNN) NNN-NNNN",
        "+NN NN NNNN NNNN",
        "+NNNNNNNNNNN",
        "(NNN) NNN-NNNN",
        "NNN-NNN-NNNN",
        "NNN.NNN.NNNN",
        "0NN NNNN NNNN",
        "0N NN NN NN NN",
    ),
    None: (
        "version N.N.",
        "N.O.N",
        "O",
        "O, O and O",
        "20NN-0N-1N",
        "1N/0N/20NN 1N:NN",
        "(19NN)",
        "19NN-20NN",
        "$N,NNN.NN",
        "NN.N%",
        "#NNNNN",
        "https://W.T/W/NNNN",
        "W.W",
        "@W",
        "[N] (W)",
        "W=XXXXXXXXXXXXXXXXXX",
        'W = "XXXXXXXXXXXXXXXXXXXXXXXXXXXXXXXX"',
        "UUUUUUUUUUUUUUUUUUUU",
    ),
}
_LOCAL_PART_FORMATS = ("W", "W.W", "W.NN", "W_W", "WNN")
_TOP_LEVEL_DOMAINS = ("com", "org", "net", "de", "fr", "es", "io")
_VALUES_PER_PASSAGE = 3
# Fraction of passages in which two values are inserted next to each other.
_ADJACENT_VALUE_RATE = 0.3


def generate_synthetic_examples(
    passages: Sequence[str], count: int, seed: int = 0
) -> list[Example]:
    """Generate `count` examples by cycling through `passages`, or from random words if empty."""
    rng = Random(seed)
    passages = passages or [_fill_template("W " * 30, rng) for _ in range(count)]
    return [_inject_pii(passage, rng) for passage in islice(cycle(passages), count)]


def _inject_pii(text: str, rng: Random) -> Example:
    text = f" {text} "
    spans = find_pattern_spans(text)
    boundaries = [
        match.end() for match in re.finditer(r"(?<![0-9)])\s(?![0-9(])", text)
    ]
    positions = rng.sample(boundaries, min(len(boundaries), _VALUES_PER_PASSAGE))
    if rng.random() < _ADJACENT_VALUE_RATE:
        positions += positions[:1]
    for pos in sorted(positions, reverse=True):
        kind = rng.choice([*PII_KINDS, None, None])
        value = _generate_value(kind, rng)
        inserted = value + rng.choice([" ", " ", " ", ". ", ", ", "\n"])
        text = text[:pos] + inserted + text[pos:]
        shift = len(inserted)
        spans = [
            s if s.start < pos else Span(s.kind, s.start + shift, s.end + shift)
            for s in spans
        ]
        if kind:
            spans.append(Span(kind, pos, pos + len(value)))
    return text, spans


def _generate_value(kind: str | None, rng: Random) -> str:
    value = _fill_template(rng.choice(_FORMATS[kind]), rng)
    if kind == "card":
        return value[:-1] + str(-luhn_remainder(extract_digits(value[:-1]) + "0") % 10)
    return value


def _fill_template(template: str, rng: Random) -> str:
    generators = {
        "N": lambda: rng.choice(string.digits),
        "O": lambda: str(rng.randrange(256)),
        "X": lambda: f"{rng.randrange(16):x}",
        "U": lambda: rng.choice(string.ascii_uppercase + string.digits),
        "W": lambda: "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9))),
        "M": lambda: _fill_template(rng.choice(_LOCAL_PART_FORMATS), rng),
        "T": lambda: rng.choice(_TOP_LEVEL_DOMAINS),
    }
    return "".join(
        generators[char]() if char in generators else char for char in template
    )
