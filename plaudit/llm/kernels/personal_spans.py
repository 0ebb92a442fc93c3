"""PII span detection for a single text: strict rule-based matching, candidate generation and feature extraction."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone", "ssn", "iban", "secret")
EMAIL, IP, CARD, PHONE, SSN, IBAN, SECRET = range(len(KINDS))


class Span(NamedTuple):
    """The code point range ``[start, end)``. Spans sort by start and then in the order of ``KINDS``."""

    start: int
    kind: int
    end: int


_LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_DOTTED_QUAD = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_DIGIT_GROUPS = re.compile(r"[0-9][0-9]*+(?:[ -][0-9]++)*")
_INTERNATIONAL_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NUMBER = re.compile(r"[0-9][0-9]*")


def strict_spans(text: str) -> list[Span]:
    """Find email addresses, IPv4 addresses, Luhn-valid card numbers and international phone numbers.

    Matches of the same kind are leftmost and non-overlapping. A match that fails validation is dropped
    without a retry. All patterns run in linear time.
    """
    spans = list(_find_emails(text))
    if _NUMBER.search(text):
        rules = (
            (IP, _DOTTED_QUAD, _is_ip),
            (CARD, _DIGIT_GROUPS, _is_card),
            (PHONE, _INTERNATIONAL_PHONE, _is_phone),
        )
        for kind, pattern, is_valid in rules:
            spans += [
                Span(match.start(), kind, match.end())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            ]
    return sorted(spans)


def _find_emails(text: str) -> Iterator[Span]:
    """Match each domain, then scan backward; a forward search would retry at every letter of a long word."""
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        start = min_start + len(text[min_start : domain.start()].rstrip(_LOCAL_PART))
        min_start = domain.start()
        if start < domain.start():
            min_start = domain.end()
            yield Span(start, EMAIL, min_start)


def _extract_digits(value: str) -> str:
    return "".join(_NUMBER.findall(value))


def _is_ip(value: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split("."))


def _is_card(value: str) -> bool:
    digits = _extract_digits(value) if len(value) >= 12 else ""
    if not 12 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_phone(value: str) -> bool:
    return 9 <= len(_extract_digits(value)) <= 15


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
        == 1
    )


_AT = r"(?: ?[\[(]at[\])] ?| at )"
_DOT = r"(?: ?[\[(]dot[\])] ?| dot |\.)"
_CANDIDATE_PATTERNS = [
    (kind, re.compile(pattern, re.ASCII))
    for kind, pattern in (
        (
            EMAIL,
            rf"(?i)(?<![\w.+-])[\w.+-]{{1,40}}+{_AT}[a-z0-9-]{{1,24}}+(?:{_DOT}[a-z0-9-]{{2,12}}+){{1,3}}\b",
        ),
        (IP, r"(?i)(?<![\w:])(?:[0-9a-f]{0,4}:){2,7}[0-9a-f]{1,4}\b"),
        (CARD, r"\b\d{13,19}\b"),
        (CARD, r"\b(?=(\d{4}([ .-])\d{4}\2\d{4}\2\d{4})\b)"),
        (
            PHONE,
            r"(?<![\w+])(?:\(\d{2,5}\) ?\d{3,8}|\d{2,5}[ ./-]\d{2,8})(?:[ .-]\d{2,4}){0,3}\b",
        ),
        (PHONE, r"\b\d{10,11}\b"),
        (SSN, r"\b\d{3}[ -]?\d{2}[ -]?\d{4}\b"),
        (IBAN, r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?\d{1,3})?\b"),
        (SECRET, r"(?<![\w-])(?=[A-Za-z_-]{0,127}\d)[\w-]{16,128}(?![\w-])"),
    )
]

# Every candidate contains a trigger and has a bounded length, so only the regions around triggers are scanned.
_TRIGGER_PATTERNS = [
    _NUMBER,
    *map(re.compile, (r"at[\])]", r"AT[\])]", " dot ", " DOT ")),
]
_MAX_CANDIDATE_CHARS = 130


def candidates(text: str) -> list[Span]:
    """Return all spans that match a candidate PII pattern. They may overlap, and most are false positives."""
    regions: list[list[int]] = []
    for start, end in sorted(
        match.span()
        for trigger in _TRIGGER_PATTERNS
        for match in trigger.finditer(text)
    ):
        if not regions or start - _MAX_CANDIDATE_CHARS > regions[-1][1]:
            regions.append([max(start - _MAX_CANDIDATE_CHARS, 0), 0])
        regions[-1][1] = end + _MAX_CANDIDATE_CHARS
    spans = set()
    for region in regions:
        for kind, pattern in _CANDIDATE_PATTERNS:
            # Patterns with a group capture inside a lookahead to find overlapping matches.
            group = min(pattern.groups, 1)
            spans.update(
                Span(match.start(group), kind, match.end(group))
                for match in pattern.finditer(text, *region)
            )
    return sorted(spans)


# English, German, French and Spanish keywords for each kind. The final group indicates non-PII numbers.
CONTEXT_KEYWORDS = (
    ("email", "e-mail", "mail", "contact", "write to", "kontakt", "courriel", "correo"),
    ("ip", "ipv6", "host", "client", "connected from"),
    ("card", "visa", "mastercard", "karte", "carte", "tarjeta"),
    (
        "phone",
        "tel",
        "call",
        "mobile",
        "cell",
        "fax",
        "reach me",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    ("ssn", "social security", "taxpayer"),
    ("iban", "account", "bank", "konto", "compte", "cuenta"),
    ("token", "key", "secret", "password", "bearer", "passwort", "clé", "clave"),
    (
        *(
            "order",
            "invoice",
            "serial",
            "sku",
            "isbn",
            "tracking",
            "ticket",
            "item",
            "part",
            "ref",
            "version",
            "build",
        ),
        *("commit", "sha", "md5", "checksum", "hash", "uuid", "date", "total", "page"),
        *("rechnung", "commande", "pedido"),
    ),
)
_CONTEXT_KEYWORD_PATTERN = re.compile(
    "(?<![a-z])(?:{})(?![a-z])".format(
        "|".join(f"({'|'.join(words)})" for words in CONTEXT_KEYWORDS)
    )
)
_CONTEXT_CHARS = 32
_DATE = re.compile(r"(?:19|20)\d\d[./-]\d\d\b|\d\d[./-]\d\d[./-](?:19|20)?\d\d$")
_KEY_PREFIX = re.compile(r"AKIA|AIza|gh[pos]_|[sp]k[_-]|xox[bp]-")
_CHARACTER_CLASSES = (
    string.digits,
    string.ascii_uppercase,
    string.ascii_lowercase,
    *" -.:/(_",
)

N_FEATURES = len(KINDS) + len(_CHARACTER_CLASSES) + 19


def extract_features(text: str, span: Span) -> list[float]:
    """Build a feature vector from a candidate's kind, format and surrounding context."""
    value = text[span.start : span.end]
    right_context = text[span.end : span.end + 2]
    left_context = text[max(span.start - _CONTEXT_CHARS, 0) : span.start].lower()
    digit_groups = _NUMBER.findall(value) or [""]
    *_, keyword_match = None, *_CONTEXT_KEYWORD_PATTERN.finditer(left_context)
    return [
        *(span.kind == kind for kind in range(len(KINDS))),
        *(
            sum(character in char_class for character in value)
            for char_class in _CHARACTER_CLASSES
        ),
        len(value),
        len(set(value)),
        len(digit_groups),
        len(digit_groups) / len(value),
        len(digit_groups[0]),
        len(digit_groups[-1]),
        int(digit_groups[0][:1] or -1),
        all(character in string.hexdigits for character in value),
        _is_iban(value) if span.kind == IBAN else _is_card(value),
        _DATE.match(value) is not None,
        _KEY_PREFIX.match(value) is not None,
        "::" in value or "[" in value,
        value.lower().count("dot"),
        left_context[-2:-1].isdigit(),
        right_context[1:].isdigit(),
        left_context.rstrip(" \"'").endswith(("=", ":")),
        keyword_match is not None and keyword_match.lastindex == span.kind + 1,
        keyword_match is not None and keyword_match.lastindex == len(CONTEXT_KEYWORDS),
        len(left_context) - keyword_match.end() if keyword_match else _CONTEXT_CHARS,
    ]
