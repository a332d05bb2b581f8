"""Generate labelled training data from an unlabelled corpus by injecting synthetic PII and hard negatives.

All injected values are randomly generated, not taken from real people.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator, Sequence
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailflow.llm.corpus import sanitize_text
from trailflow.llm.pii_candidates import (
    CUES,
    NON_PII_CUES,
    KEY_PREFIXES,
    iban_remainder,
    is_well_formed,
)
from trailflow.storage import materialize

NUM_EXAMPLES = 4000

_EXCERPT_CHARS = 200
_SPANS_TYPE = pa.list_(
    pa.struct({"start": pa.int64(), "end": pa.int64(), "kind": pa.string()})
)

# Template placeholders: each expands to a random character from its alphabet, and "~" expands to a random word.
_ALPHABETS = {
    "#": string.digits,
    "%": "0123456789abcdef",
    "^": string.ascii_uppercase + "234567",
    "*": string.ascii_letters + string.digits,
    "&": string.ascii_letters + string.digits + "+/",
    "$": string.ascii_letters + string.digits + "-_",
}
# Formats that are PII regardless of context.
_UNAMBIGUOUS_TEMPLATES = {
    "email": (
        *(
            "~.##@~#.~.com",
            "~@~.org",
            "~.~ @ ~.net",
            "~ [at] ~ [dot] com",
            "~##(at)~.de",
            "~[at]~[dot]org",
        ),
        *("~.~ at ~ dot com", "~ AT ~ DOT net", "~ (at) ~ (dot) co (dot) uk"),
    ),
    "ip": (
        *(
            "1##.##.1##.#",
            "##.1##.##.21#",
            "1##[.]##[.]#[.]1##",
            "2001:db8:%%%%::%%%%",
            "fe80::%%%:%%%%:%%%%:%%%%",
        ),
        "2%%%:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%",
    ),
    "card": (
        "#" * 16,
        "#### #### #### ####",
        "####-####-####-####",
        "####.####.####.####",
        "3### ###### #####",
    ),
    "phone": (
        *(
            "+1 (###) ###-####",
            "(###) ###-####",
            "###-###-####",
            "###.###.####",
            "1-###-###-####",
            "+## ## #### ####",
        ),
        *(
            "0# ## ## ## ##",
            "0## #### ####",
            "0###/#######",
            "(0##) #### ####",
            "00## ### #######",
        ),
    ),
    "ssn": ("1##-##-####", "4##-##-####", "5##-##-####"),
    "iban": (
        "DE00" + "#" * 18,
        "GB00^^^^" + "#" * 14,
        "FR00 #### #### #### #### #### ###",
        "ES00" + " ####" * 5,
    ),
    "secret": tuple(
        prefix + ("^" * 16 if prefix.isupper() else "*" * 32) for prefix in KEY_PREFIXES
    ),
}
# Formats that are PII only when preceded by a matching context keyword.
_AMBIGUOUS_TEMPLATES = {
    "card": ("#" * 13, "#" * 15, "#" * 19),
    "phone": ("##########", "### ### ####", "0##########"),
    "ssn": ("#########", "### ## ####"),
    "secret": (
        *("%" * size for size in (12, 16, 20, 32, 40, 64, 256)),
        *("*" * size for size in (8, 12, 24, 40)),
        *("~##!~", "&" * 240, "&" * 342 + "=="),
        *(f"eyJ{'$' * 33}.eyJ{'$' * size}.{'$' * 43}" for size in (220, 900)),
    ),
}
# Non-PII formats that still match the candidate patterns.
_HARD_NEGATIVE_TEMPLATES = (
    *(
        "##:##:##",
        "20##-0#-1#T1#:##:##",
        "0#.0#.20##",
        "0#/1#/19##",
        "0#-1#-20##",
        "0.##########",
        "###.#########",
    ),
    *("978-#-##-######-#", "978" + "#" * 10, "#.#.#.#.#", "3##.4##.##.7##"),
    *("19## 19## 20## 20##", "### ### #### ### ##"),
    *(
        "%%%%%%%%-%%%%-4%%%-a%%%-%%%%%%%%%%%%",
        "~@#.##.#",
        "~@~",
        "~ @ ~",
        "~ @ #.##",
        "~::%%%",
        "~: ~~",
        "~=~_~",
    ),
    *(
        "https://~.org/~/####",
        "~_~_~_20##",
        "~-~-~-##",
        "^^##^^^^^^^^^^",
        "AB" + "#" * 14,
        "~: ######",
        "~ = ~.~()",
    ),
)
_SEPARATORS = (" ", ": ", "=", " = ", ' = "', '": "', " is ", " #")


def generate_synthetic_examples(
    docs: DataFrame, num_examples: int = NUM_EXAMPLES, seed: int = 0
) -> DataFrame:
    """Generate exactly ``num_examples`` rows of ``text`` and its PII ``spans``, even if ``docs`` is empty.

    Each example is built from a hash-sampled excerpt of the corpus. Only alphabetic words from the excerpt are used,
    so real PII in the corpus is never labelled as negative.
    """
    hashed_texts = docs.select(sanitize_text().alias("text")).withColumn(
        "draw", F.xxhash64("text", F.lit(seed))
    )
    excerpt_start = (
        F.pmod("draw", F.greatest(F.length("text") - _EXCERPT_CHARS, F.lit(1))).cast(
            "int"
        )
        + 1
    )
    excerpts = hashed_texts.groupBy(F.pmod("draw", F.lit(num_examples)).alias("id"))
    excerpts = excerpts.agg(
        F.min(F.substring("text", excerpt_start, _EXCERPT_CHARS)).alias("excerpt")
    )

    def generate_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                _generate_example(Random(f"{seed}/{row['id']}"), row["excerpt"] or "")
                for row in batch.to_pylist()
            ]
            texts, spans = zip(*rows)
            yield pa.record_batch(
                {"text": texts, "spans": pa.array(spans, _SPANS_TYPE)}
            )

    inputs = docs.sparkSession.range(num_examples).join(
        F.broadcast(excerpts), "id", "left"
    )
    examples = inputs.mapInArrow(
        generate_batches,
        "text string, spans array<struct<start: long, end: long, kind: string>>",
    )
    # Training also runs in Python. Chaining both steps in one task would permanently double an executor's workers.
    return materialize(examples, "planted-examples")


def _generate_example(
    rng: Random, excerpt: str
) -> tuple[str, list[tuple[int, int, str]]]:
    words = [word for word in excerpt.split() if word.strip(".,!?#*$%&|").isalpha()]
    words = words or [_generate_word(rng) for _ in range(8)]
    text, spans = "", []
    for _ in range(3):
        text += "".join(
            f"{word} " for word in rng.choices(words, k=rng.choice((0, 2, 5, 8)))
        )
        kind, cue, value = _generate_value(rng)
        separator = rng.choice(_SEPARATORS) if cue else ""
        text += rng.choice((cue, cue, cue.title(), cue.upper())) + separator
        if kind:
            spans.append((len(text), len(text) + len(value), kind))
        text += (
            value
            + '"' * separator.endswith('"')
            + rng.choice((" ", " ", " ", ". ", ", ", "\n", "; "))
        )
    return text + rng.choice(words), spans


def _generate_value(rng: Random) -> tuple[str | None, str, str]:
    """Return a random ``(kind, cue, value)``. The kind is ``None`` for non-PII, and the preceding cue may be empty."""
    random_value = rng.random()
    if random_value < 0.4:
        kind = rng.choice(list(_UNAMBIGUOUS_TEMPLATES))
        value = _with_check_digits(
            rng, kind, _fill_template(rng, _UNAMBIGUOUS_TEMPLATES[kind])
        )
        return kind, rng.choice(("", "", rng.choice(CUES[kind]))), value
    non_pii_cue = rng.choice(("", rng.choice(NON_PII_CUES)))
    if random_value < 0.65:
        return None, non_pii_cue, _fill_template(rng, _HARD_NEGATIVE_TEMPLATES)
    if random_value < 0.7:
        return (
            None,
            rng.choice(NON_PII_CUES),
            _fill_template(rng, ("#" * 16, "###-###-####", "####-####-####-####")),
        )
    kind = rng.choice([*_AMBIGUOUS_TEMPLATES, "secret"])
    value = _fill_template(rng, _AMBIGUOUS_TEMPLATES[kind])
    value = value.upper() if rng.random() < 0.15 else value
    return (
        (kind, rng.choice(CUES[kind]), value)
        if random_value < 0.85
        else (None, non_pii_cue, value)
    )


def _generate_word(rng: Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))


def _fill_template(rng: Random, templates: Sequence[str]) -> str:
    return "".join(
        (
            _generate_word(rng)
            if character == "~"
            else rng.choice(_ALPHABETS.get(character, character))
        )
        for character in rng.choice(templates)
    )


def _with_check_digits(rng: Random, kind: str, value: str) -> str:
    """Set valid check digits. Some card numbers are left uncorrected, since a mistyped one is almost as sensitive."""
    if kind == "iban":
        return (
            f"{value[:2]}{98 - iban_remainder(value.replace(' ', '')):02d}{value[4:]}"
        )
    if kind == "card" and rng.random() < 0.7:
        return next(
            value[:-1] + digit
            for digit in string.digits
            if is_well_formed(kind, value[:-1] + digit)
        )
    return value
