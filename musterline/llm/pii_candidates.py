"""Candidate generation and feature extraction for PII detection.

Four strict patterns find matches that are treated as certain. Looser patterns generate the other
candidates, one for each PII type a span could be, for a model to classify. No span crosses a line
break, and all patterns run in time linear in the text length.
"""

from __future__ import annotations

import ipaddress
import math
import re
import string
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

STRICT_PII_TYPES = ("email", "ip", "card", "phone")
PII_TYPES = (*STRICT_PII_TYPES, "national_id", "iban", "secret")

# Context keywords per PII type in English, German, French and Spanish. The "harmless" keywords
# indicate likely false positives.
CONTEXT_KEYWORDS = {
    "email": "email mail contact write kontakt courriel correo",
    "ip": "ip address host client server login",
    "card": "card visa mastercard amex karte carte tarjeta",
    "phone": "phone tel call mobile fax telefon handy téléphone portable teléfono móvil",
    "national_id": "ssn social taxpayer passport ausweis passeport dni",
    "iban": "iban account transfer konto compte cuenta",
    "secret": "password passwd pwd token secret key bearer passwort passe contraseña clave",
    "harmless": "order invoice isbn version build commit checksum sha ticket serial total price "
    "date page width name mode bestellung rechnung commande facture pedido factura",
}
# Access key prefixes of widely used services.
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
    "eyJ",
)

_CONTEXT_KEYWORD_SETS = {
    kind: frozenset(words.split()) for kind, words in CONTEXT_KEYWORDS.items()
}
_CONTEXT_CHARS = 40
_MAX_NUMBER_GROUPS = 6

_PREFILTER_PATTERN = re.compile(r"[0-9@=:(\[_]")
_MAILBOX_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_DIGIT_SEQUENCE_PATTERN = re.compile(r"[+(0-9](?:[ ().-]{0,2}+[0-9]){6,}+")
_DIGIT_COUNT_RANGES = {
    "card": range(13, 20),
    "phone": range(7, 16),
    "national_id": range(9, 10),
}
_AT_PATTERN = r"(?: ?@ ?| ?[\[(]at[\])] ?)"
_DOT_PATTERN = r"(?:\.| ?[\[(]dot[\])] ?)"
# Each entry has a cheap prefilter that the line must match, and a pattern whose group 1 is the span.
_CANDIDATE_PATTERNS = [
    (kind, re.compile(prefilter), re.compile(pattern))
    for kind, prefilter, pattern in [
        (
            "email",
            r"@|at[\])]",
            rf"(?<![\w.%+-])([\w.%+-]++{_AT_PATTERN}[\w-]++(?:{_DOT_PATTERN}[\w-]++)++)",
        ),
        (
            "ip",
            r":\w*+:",
            r"(?<![\w:])((?:[0-9A-Fa-f]{0,4}+:){2,7}[0-9A-Fa-f]{1,4})(?![\w:])",
        ),
        (
            "iban",
            r"[A-Z][0-9]{2}",
            r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?)\b",
        ),
        ("secret", r"[=:]", r"""[=:] ?["']?([^\s"',;]{6,}+)"""),
        ("secret", r"", r"(?a)(?<![\w-])([\w-]{20,}+)"),
    ]
]
_CHAR_SHAPE_TABLE = str.maketrans(
    string.ascii_letters + string.digits, "a" * 26 + "A" * 26 + "9" * 10
)


class Span(NamedTuple):
    """A PII type and the range of code points it covers, end exclusive."""

    kind: str
    start: int
    end: int


def generate_candidates(text: str) -> Iterator[tuple[Span, bool]]:
    """Yield (span, is_certain) per line: strict matches, then candidates they do not fully cover."""
    has_key_prefix = any(prefix in text for prefix in KEY_PREFIXES)
    offset = 0
    for line in text.split("\n"):
        if has_key_prefix or _PREFILTER_PATTERN.search(line):
            covered = bytearray(len(line))
            for kind, start, end in _find_strict_matches(line):
                covered[start:end] = b"\1" * (end - start)
                yield Span(kind, offset + start, offset + end), True
            for kind, start, end in _find_candidate_matches(line):
                if covered.find(0, start, end) >= 0:
                    yield Span(kind, offset + start, offset + end), False
        offset += len(line) + 1


def extract_features(text: str, span: Span) -> list[float]:
    """Return a candidate's feature vector, covering its type, format, checksums and context."""
    kind, start, end = span
    value = text[start:end]
    shape = value.translate(_CHAR_SHAPE_TABLE)
    digit_groups = re.findall("[0-9]+", value) or [""]
    left_context = text[max(start - _CONTEXT_CHARS, 0) : start]
    left_shape = left_context[-2:].translate(_CHAR_SHAPE_TABLE)
    right_shape = text[end : end + 2].translate(_CHAR_SHAPE_TABLE)
    words_by_distance = re.findall(r"[^\W\d_]+", left_context.lower())[::-1]

    def keyword_proximity(keywords: frozenset[str]) -> float:
        return next(
            (
                1 / rank
                for rank, word in enumerate(words_by_distance, 1)
                if word in keywords
            ),
            0,
        )

    char_frequencies = [count / len(value) for count in Counter(value).values()]
    return [
        *(kind == pii_type for pii_type in PII_TYPES),
        len(value),
        *(shape.count(symbol) for symbol in "9aA .-(:/+"),
        len(digit_groups),
        len(digit_groups[0]),
        len(digit_groups[-1]),
        min(map(len, digit_groups)),
        max(map(len, digit_groups)),
        digit_groups[0].startswith("0"),
        -sum(p * math.log2(p) for p in char_frequencies),
        not value.strip(string.hexdigits),
        value.startswith(KEY_PREFIXES),
        passes_luhn("".join(digit_groups)),
        kind == "iban" and iban_remainder(value) == 1,
        kind == "ip" and _is_ip_address(value),
        keyword_proximity(_CONTEXT_KEYWORD_SETS[kind]),
        keyword_proximity(_CONTEXT_KEYWORD_SETS["harmless"]),
        "9" in left_shape,
        "9" in right_shape,
        left_shape[-1:].isalnum() or right_shape[:1].isalnum(),
        left_context.rstrip(" \"'").endswith(("=", ":")),
    ]


def passes_luhn(digits: str) -> bool:
    """Return whether ``digits`` ends in a valid Luhn check digit."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum of an IBAN, which is 1 if it is valid."""
    compact = iban.replace(" ", "")
    return (
        int("".join(str(int(symbol, 36)) for symbol in compact[4:] + compact[:4])) % 97
    )


def _find_strict_matches(line: str) -> Iterator[tuple[str, int, int]]:
    """Yield each strict pattern's leftmost matches that pass validation; failures are not retried."""
    cursor = 0
    for match in _DOMAIN_PATTERN.finditer(line):
        cursor = max(cursor, line.rfind("@", cursor, match.start()))
        start = cursor + len(line[cursor : match.start()].rstrip(_MAILBOX_CHARS))
        if start < match.start():
            cursor = match.end()
            yield "email", start, cursor
    for match in _IP_PATTERN.finditer(line):
        octets = [octet.lstrip("0").zfill(3) for octet in match[0].split(".")]
        if all(len(octet) == 3 and octet <= "255" for octet in octets):
            yield "ip", *match.span()
    for match in _CARD_PATTERN.finditer(line):
        digits = match[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            yield "card", *match.span()
    for match in _PHONE_PATTERN.finditer(line):
        if 9 <= sum(map(str.isdigit, match[0])) <= 15:
            yield "phone", *match.span()


def _find_candidate_matches(line: str) -> Iterator[tuple[str, int, int]]:
    for digit_sequence in _DIGIT_SEQUENCE_PATTERN.finditer(line):
        groups = list(
            re.compile(r"[+(]*[0-9](?:\S*[0-9])?").finditer(
                line, *digit_sequence.span()
            )
        )
        for i, first_group in enumerate(groups):
            n_digits = 0
            for last_group in groups[i : i + _MAX_NUMBER_GROUPS]:
                n_digits += sum(map(str.isdigit, last_group[0]))
                for kind, valid_lengths in _DIGIT_COUNT_RANGES.items():
                    if n_digits in valid_lengths:
                        yield kind, first_group.start(), last_group.end()
    for kind, prefilter, pattern in _CANDIDATE_PATTERNS:
        if prefilter.search(line):
            yield from ((kind, *match.span(1)) for match in pattern.finditer(line))


def _is_ip_address(value: str) -> bool:
    try:
        ipaddress.ip_address(value)
    except ValueError:
        return False
    return True
