"""Regex matching of high-confidence and candidate PII spans, and feature extraction for scoring candidates.

Offsets are in code points, and the end is exclusive. Every pattern runs in time linear in the text length.
"""

from __future__ import annotations

import ipaddress
import math
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import regex

KINDS = ("email", "ip", "card", "phone", "ssn", "iban", "secret")
HIGH_CONFIDENCE_KINDS = KINDS[:4]

# API key prefixes of widely used services.
KEY_PREFIXES = (
    "AKIA",
    "ASIA",
    "AIza",
    "ghp_",
    "gho_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xoxb-",
    "xoxp-",
)
_KEY_PREFIX = "|".join(KEY_PREFIXES)

# Prefilter: the patterns below can only match lines that match this. Most lines of prose do not.
TRIGGER = r"[0-9@=:]|[\[({] ?(?:at|AT) ?[\])}]| (?:dot|DOT) |" + _KEY_PREFIX

_TRIGGER = regex.compile(TRIGGER)
# Formats that are redacted regardless of context. The lookbehinds only avoid retrying inside a failed match.
_HIGH_CONFIDENCE_PATTERNS = {
    "email": regex.compile(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": regex.compile(r"[0-9]++(?:[ -][0-9]++)*+"),
    "phone": regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}

_AT = r"(?:@| @ | ?[\[({] ?(?:at|AT) ?[\])}] ?)"
_SPELLED_DOT = r"(?: ?[\[({] ?(?:dot|DOT) ?[\])}] ?| (?:dot|DOT) )"
# Candidate patterns favour recall over precision. Their matches may overlap arbitrarily.
_CANDIDATE_PATTERNS = [
    (kind, regex.compile(pattern))
    for kind, pattern in (
        (
            "email",
            rf"(?<![\w.%+-])[\w.%+-]{{1,64}}+{_AT}[\w-]{{1,63}}+(?:(?:\.|{_SPELLED_DOT})[\w-]{{1,63}}+){{0,5}}",
        ),
        (
            "email",
            rf"(?<![\w.%+-])[\w.%+-]{{1,64}}+ (?:at|AT) [\w.-]{{1,63}}+(?: (?:dot|DOT) [\w-]{{1,63}}+){{1,4}}",
        ),
        ("ip", r"(?<![0-9])[0-9]{1,3}(?:(?:\.|\[\.\])[0-9]{1,3}){3}(?![0-9])"),
        ("ip", r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])"),
        ("card", r"(?<![0-9])[0-9]{13,19}(?![0-9])"),
        (
            "card",
            r"(?<![0-9])[0-9]{4}([ .-])(?:[0-9]{6}\1[0-9]{5}|(?:[0-9]{4}\1){2}[0-9]{4})(?![0-9])",
        ),
        (
            "phone",
            r"(?<![0-9+])(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-]?)[0-9]{3}[ .-]?[0-9]{4}(?![0-9])",
        ),
        (
            "phone",
            r"(?<![0-9+])(?:\+|\(?0)(?=(?:[0-9][ )./-]{0,2}){8})[0-9]{1,4}\)?(?:[ ./-]?[0-9]{2,8}+){1,4}\b",
        ),
        ("ssn", r"(?<![0-9])[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}(?![0-9])"),
        (
            "iban",
            r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?(?![A-Za-z0-9])",
        ),
        ("secret", r"""(?<=\w["']? ?[=:] ?["']?)[^\s"'=:,;]{6,}+={0,2}"""),
        (
            "secret",
            rf"(?<![\w+-])(?={_KEY_PREFIX}|[A-Za-z_+-]{{0,40}}+[0-9])[A-Za-z0-9_+-]{{16,}}+={{0,2}}",
        ),
    )
]

# Context keywords that indicate each kind of PII, in English, German, French and Spanish.
CUES = {
    "email": ("email", "e-mail", "mail", "contact", "write to", "courriel", "correo"),
    "ip": ("ip", "ip address", "host", "client", "server", "login from"),
    "card": (
        "card",
        "card number",
        "visa",
        "mastercard",
        "amex",
        "kreditkarte",
        "carte",
        "tarjeta",
    ),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "cell",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "ssn": ("ssn", "social security", "social security number", "taxpayer"),
    "iban": ("iban", "account", "bank", "konto", "compte", "cuenta"),
    "secret": (
        "password",
        "passwd",
        "pwd",
        "secret",
        "token",
        "api_key",
        "apikey",
        "access_key",
        "bearer",
        "passwort",
    ),
}
# Context keywords that indicate a non-PII number or code.
NON_PII_CUES = (
    *(
        "order",
        "invoice",
        "tracking",
        "isbn",
        "serial",
        "part",
        "sku",
        "ref",
        "id",
        "version",
        "release",
        "build",
    ),
    *(
        "section",
        "commit",
        "sha",
        "md5",
        "checksum",
        "timestamp",
        "date",
        "time",
        "total",
        "price",
        "name",
        "url",
    ),
)

_CUE_KINDS = {cue: kind for kind, cues in CUES.items() for cue in cues} | dict.fromkeys(
    NON_PII_CUES, ""
)
_LAST_CUE = regex.compile(r"(?r)(?<![^\W_])\L<cues>(?![^\W_])", cues=sorted(_CUE_KINDS))
_DIGIT_GROUP = regex.compile(r"[0-9]+")
_CONTEXT_CHARS = 32
_MARKS = " -.:/(+_@[="


class Span(NamedTuple):
    """A character range in a text and its PII kind."""

    start: int
    end: int
    kind: str


def _lines_with_trigger(text: str) -> Iterator[tuple[int, int]]:
    end = 0
    while match := _TRIGGER.search(text, end):
        end = text.find("\n", match.end()) + 1 or len(text)
        yield text.rfind("\n", 0, match.start()) + 1, end


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def iban_remainder(iban: str) -> int:
    """Return the ISO 7064 mod-97 remainder of an IBAN, which is 1 if its check digits are valid."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def _is_ipv6(value: str) -> bool:
    try:
        return bool(ipaddress.IPv6Address(value))
    except ValueError:
        return False


def is_well_formed(kind: str, value: str) -> bool:
    """Return whether a matched value passes the checksum, range or format validation for its kind."""
    groups = _DIGIT_GROUP.findall(value)
    digits = "".join(groups)
    match kind:
        case "ip" if ":" in value:
            return _is_ipv6(value)
        case "ip":
            return all(
                len(group.lstrip("0")) <= 3 and int(group[-3:]) <= 255
                for group in groups
            )
        case "card":
            return 14 <= len(digits) <= 19 and _passes_luhn(digits)
        case "phone":
            return 10 <= len(digits) <= 15
        case "ssn":
            return (
                "000" < digits[:3] < "900"
                and digits[:3] != "666"
                and digits[3:5] != "00"
                and digits[5:] != "0000"
            )
        case "iban":
            return iban_remainder(value.replace(" ", "")) == 1
        case "secret":
            return value.startswith(KEY_PREFIXES)
    return True


def find_high_confidence_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each high-confidence pattern, excluding malformed values."""
    return [
        Span(*match.span(), kind)
        for start, end in _lines_with_trigger(text)
        for kind, pattern in _HIGH_CONFIDENCE_PATTERNS.items()
        for match in pattern.finditer(text, start, end)
        if is_well_formed(kind, match[0])
    ]


def generate_candidates(text: str) -> Iterator[tuple[Span, list[int]]]:
    """Yield every span matched by a candidate pattern, with its feature vector."""
    for start, end in _lines_with_trigger(text):
        for pattern_index, (kind, pattern) in enumerate(_CANDIDATE_PATTERNS):
            for match in pattern.finditer(text, start, end, overlapped=True):
                span = Span(*match.span(), kind)
                pattern_one_hot = [
                    pattern_index == index for index in range(len(_CANDIDATE_PATTERNS))
                ]
                yield span, [
                    *pattern_one_hot,
                    *_extract_format_features(kind, match[0]),
                    *_extract_context_features(text, span),
                ]


def _classify_character(character: str) -> int:
    """Return an ordinal class, delimiters first: 0 empty/space, 1 quote, 2 symbol, 3 connector, 4 letter, 5 digit."""
    if character.isalnum():
        return 4 + character.isdigit()
    return (
        0
        if not character.strip()
        else 1 if character in "\"'" else 3 if character in "-._/+" else 2
    )


def _extract_format_features(kind: str, value: str) -> list[int]:
    char_counts = Counter(value)
    group_lengths = [len(group) for group in _DIGIT_GROUP.findall(value)] or [0]
    entropy = -sum(
        count * math.log2(count / len(value)) for count in char_counts.values()
    ) / len(value)
    char_types = [(character.isdigit(), character.isupper()) for character in value]
    return [
        is_well_formed(kind, value),
        len(value),
        sum(group_lengths),
        sum(map(str.isupper, value)),
        sum(map(str.islower, value)),
        set(value.lower()) <= set("0123456789abcdef"),
        round(8 * entropy),
        sum(previous != current for previous, current in pairwise(char_types)),
        *(
            len(group_lengths),
            group_lengths[0],
            group_lengths[-1],
            min(group_lengths),
            max(group_lengths),
        ),
        "0123456789".find(value[0]) + 1,
        value[-2:].isalpha(),
        value.lower().count("dot"),
        *(char_counts[mark] for mark in _MARKS),
    ]


def _extract_context_features(text: str, span: Span) -> list[int]:
    before = text[max(0, span.start - _CONTEXT_CHARS) : span.start]
    after = text[span.end : span.end + _CONTEXT_CHARS]
    before_lower = before.lower()
    cue = _LAST_CUE.search(before_lower)
    cue_kind, proximity = (
        (_CUE_KINDS[cue[0]], max(1, _CONTEXT_CHARS - len(before_lower) + cue.end()))
        if cue
        else (None, 0)
    )
    return [
        proximity * (cue_kind == span.kind),
        proximity * (cue_kind == ""),
        proximity * (cue_kind not in (span.kind, "")),
        *map(_classify_character, (before[-2:-1], before[-1:], after[:1], after[1:2])),
        sum(map(str.isdigit, before)),
        sum(map(str.isdigit, after)),
    ]
