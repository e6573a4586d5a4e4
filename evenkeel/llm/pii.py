"""Detect and redact personally identifiable information (PII) by anchor expansion.

A single Aho-Corasick pass finds the anchors: at-signs, digits, URL schemes and keywords such as "IBAN". At each
anchor, a parser for that kind of PII expands to the value's boundaries and validates it. No parser scans the same
characters more than a few times, so the running time is linear in the text length for any input.
"""

import ipaddress
import re
import string
from collections.abc import Callable, Iterable, Sequence
from functools import cache, partial
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenkeel.errors import InputError
from evenkeel.llm.expressions import sanitize_text
from evenkeel.llm.workers import map_column
from evenkeel.operators.columns import require_columns


class Span(NamedTuple):
    """A PII match with zero-based code point offsets; ``end`` is exclusive."""

    kind: str
    start: int
    end: int


class _Anchor(NamedTuple):
    """An anchor's position in a text. ``floor`` is the end offset of the previous parse of the same kind."""

    text: str
    start: int
    end: int
    floor: int


class _ParseResult(NamedTuple):
    """The range consumed by a parser. It is not parsed again for the same kind, even if invalid."""

    start: int
    end: int
    valid: bool


_MAILBOX_CHARACTERS = frozenset(string.ascii_letters + string.digits + "._%+-")
_IPV6_CHARACTERS = frozenset(string.hexdigits + ":")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DIGITS_OR_QUAD = re.compile(r"[0-9]++(?:(?:\.[0-9]++){3})?")
_DIGIT_GROUPS = re.compile(r"[0-9](?:[ -]?[0-9])*+")
_INTERNATIONAL_NUMBER = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_CARD_LAYOUT = re.compile(
    r"""(?<![0-9.])
    (?: [0-9]{15,16}
      | [0-9]{4} (?: (?:-[0-9]{4}){3} | -[0-9]{6}-[0-9]{5} )
      | [3-6][0-9]{3} (?: (?:[ ][0-9]{4}){3} | [ ][0-9]{6}[ ][0-9]{5} )  # an issuer's digit rules out lists of years
    )(?![0-9])""",
    re.VERBOSE,
)
_SEPARATED_DIGITS = re.compile(r"[0-9][ -][0-9]")
_LAST_DIGIT_OF_WORD = re.compile(r"[0-9](?=[.)]* )")
_MAX_PHONE_CHARS = 40
_COLON_GROUPS = re.compile(r"[\w:]++(?:\.[0-9]++)*+")
_STREET_ADDRESS_PREFIX = re.compile(
    r"(?<![\w.,-])[0-9]{1,5}[A-Za-z]?(?: [A-Z][\w'-]{1,20}){1,3}\Z"
)
_MAX_ADDRESS_PREFIX_CHARS = 72

# Optional text between a keyword and its value, as in "account no.: 1234".
_KEYWORD_SUFFIX_PATTERN = r"\.?(?: (?i:number|no|nr|id)\.?)? ?[:=#]? {0,3}"


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character in string.digits]


def _expand_left(anchor: _Anchor, characters: frozenset[str]) -> int:
    start = anchor.start
    while start > anchor.floor and anchor.text[start - 1] in characters:
        start -= 1
    return start


def _parse_email(anchor: _Anchor) -> _ParseResult | None:
    start = _expand_left(anchor, _MAILBOX_CHARACTERS)
    domain = _DOMAIN.match(anchor.text, anchor.end)
    return (
        _ParseResult(start, domain.end(), True)
        if domain and start < anchor.start
        else None
    )


def _parse_ipv4(anchor: _Anchor) -> _ParseResult:
    match = _DIGITS_OR_QUAD.match(anchor.text, anchor.start)
    parts = [part.lstrip("0") or "0" for part in match[0].split(".")]
    return _ParseResult(
        *match.span(),
        len(parts) == 4 and all(len(part) <= 3 and int(part) <= 255 for part in parts),
    )


def _is_valid_card(candidate: str) -> bool:
    digits = _extract_digits(candidate)
    luhn_sum = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _parse_card(anchor: _Anchor) -> _ParseResult:
    match = _DIGIT_GROUPS.match(anchor.text, anchor.start)
    return _ParseResult(*match.span(), _is_valid_card(match[0]))


def _parse_card_with_adjacent_digits(anchor: _Anchor) -> _ParseResult | None:
    """Parse a standard-format card number that ``_parse_card`` merges with adjacent digits, such as an expiry date."""
    match = _CARD_LAYOUT.match(anchor.text, anchor.start)
    if not match or not _is_valid_card(match[0]):
        return None
    boundaries = (match.start() - 2, match.end() - 1)
    return _ParseResult(
        *match.span(),
        any(_SEPARATED_DIGITS.match(anchor.text, offset) for offset in boundaries),
    )


def _is_valid_phone(candidate: str) -> bool:
    return 10 <= len(_extract_digits(candidate)) <= 15


def _parse_phone(anchor: _Anchor) -> _ParseResult | None:
    match = _INTERNATIONAL_NUMBER.match(anchor.text, anchor.start)
    return match and _ParseResult(*match.span(), _is_valid_phone(match[0]))


def _parse_phone_with_trailing_digits(anchor: _Anchor) -> _ParseResult | None:
    """Parse the longest valid whole-word prefix when ``_parse_phone`` also consumes the following number."""
    result = _parse_phone(anchor)
    if not result or result.valid:
        return None
    prefix = anchor.text[
        result.start : min(result.end, result.start + _MAX_PHONE_CHARS)
    ]
    ends = [
        digit.end()
        for digit in _LAST_DIGIT_OF_WORD.finditer(prefix)
        if _is_valid_phone(prefix[: digit.end()])
    ]
    return _ParseResult(result.start, result.start + ends[-1], True) if ends else None


def _parse_ipv6(anchor: _Anchor) -> _ParseResult:
    start = _expand_left(anchor, _IPV6_CHARACTERS)
    end = _COLON_GROUPS.match(anchor.text, anchor.start).end()
    address = anchor.text[start:end]
    try:
        ipaddress.IPv6Address(address)
    except ValueError:
        return _ParseResult(start, end, False)
    # Shorter forms, such as "a::b", are far more likely to be source code.
    has_enough_groups = sum(map(bool, address.split(":"))) >= 3
    return _ParseResult(
        start, end, has_enough_groups and not anchor.text[start - 1 : start].isalnum()
    )


def _parse_street_address(anchor: _Anchor) -> _ParseResult | None:
    search_start = max(anchor.floor, anchor.start - _MAX_ADDRESS_PREFIX_CHARS)
    match = _STREET_ADDRESS_PREFIX.search(anchor.text, search_start, anchor.start)
    return match and _ParseResult(
        match.start(),
        anchor.end,
        not anchor.text[anchor.end : anchor.end + 1].isalnum(),
    )


def _make_keyword_parser(
    pattern: str, is_valid: Callable[[str], bool] = bool
) -> Callable[[_Anchor], _ParseResult | None]:
    """Build a parser for the value after a keyword that starts a word. Group 1 of the pattern captures the value."""
    return partial(_parse_after_keyword, re.compile(pattern), is_valid)


def _parse_after_keyword(
    pattern: re.Pattern, is_valid: Callable[[str], bool], anchor: _Anchor
) -> _ParseResult | None:
    if (
        anchor.text[anchor.start - 1 : anchor.start].isalpha()
        and anchor.text[anchor.start].isalpha()
    ):
        return None
    match = pattern.match(anchor.text, anchor.end)
    return match and _ParseResult(*match.span(1), is_valid(match[1]))


def _passes_mod_97(iban: str) -> bool:
    compact = iban.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
        == 1
    )


def _case_variants(*keywords: str) -> set[str]:
    return {
        variant
        for word in keywords
        for variant in (word, word.capitalize(), word.title(), word.upper())
    }


# Maps each PII kind to its anchors and parser. Card and phone numbers that had to be split from adjacent digits
# are lower-confidence matches, reported separately as "pan" and "msisdn".
_RULES = {
    "email": (["@"], _parse_email),
    "ip": (string.digits, _parse_ipv4),
    "card": (string.digits, _parse_card),
    "phone": (["+"], _parse_phone),
    "pan": (string.digits, _parse_card_with_adjacent_digits),
    "msisdn": (["+"], _parse_phone_with_trailing_digits),
    "ipv6": ([":"], _parse_ipv6),
    "street": (
        [" Avenue", " Boulevard", " Drive", " Lane", " Road", " Street"],
        _parse_street_address,
    ),
    "login": (["://"], _make_keyword_parser(r"([^\s/:@]++:[^\s/@]++)@")),
    "dialled": (
        _case_variants("tel", "telephone", "phone", "mobile", "fax"),
        _make_keyword_parser(
            _KEYWORD_SUFFIX_PATTERN + r"(\(?[0-9](?:[ ().-]{0,2}[0-9])++)",
            lambda value: 7 <= len(_extract_digits(value)) <= 15,
        ),
    ),
    "iban": (
        _case_variants("iban"),
        _make_keyword_parser(
            _KEYWORD_SUFFIX_PATTERN
            + r"([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b",
            _passes_mod_97,
        ),
    ),
    "account": (
        _case_variants("account", "acct", "konto", "compte", "cuenta"),
        _make_keyword_parser(
            _KEYWORD_SUFFIX_PATTERN + r"([A-Z]{0,3}[0-9](?:-?[0-9])++)\b",
            lambda value: 6 <= len(_extract_digits(value)) <= 20,
        ),
    ),
    "ssn": (
        _case_variants("ssn", "social security"),
        _make_keyword_parser(
            _KEYWORD_SUFFIX_PATTERN
            + r"((?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4})\b"
        ),
    ),
    "secret": (
        _case_variants("password", "passwd", "secret", "token", "api_key", "apikey"),
        _make_keyword_parser(
            r"""["']? ?[:=] ?["']?([^\s"',;()<>]{8,}+)""",
            lambda value: bool(_extract_digits(value)),
        ),
    ),
}
PII_KINDS = tuple(_RULES)


@cache
def _build_anchor_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind, (anchors, parse) in _RULES.items():
        for anchor in anchors:
            automaton.add_word(
                anchor, [*automaton.get(anchor, []), (len(anchor), kind, parse)]
            )
    automaton.make_automaton()
    return automaton


def find_spans(text: str) -> list[Span]:
    """Return all PII spans in a text, sorted by start offset and then in ``PII_KINDS`` order.

    Spans of the same kind are matched leftmost first and never overlap; spans of different kinds may overlap.
    """
    spans, last_end = [], dict.fromkeys(PII_KINDS, 0)
    for last_index, rules in _build_anchor_automaton().iter(text):
        for length, kind, parse in rules:
            start = last_index + 1 - length
            if start >= last_end[kind] and (
                result := parse(_Anchor(text, start, last_index + 1, last_end[kind]))
            ):
                last_end[kind] = result.end
                if result.valid:
                    spans.append(Span(kind, result.start, result.end))
    return sorted(spans, key=lambda span: (span.start, PII_KINDS.index(span.kind)))


def redact(text: str, spans: Iterable[Span]) -> str:
    """Replace sorted spans with placeholders such as ``<EMAIL>``. Overlapping spans share the first placeholder."""
    parts, offset = [], 0
    for span in spans:
        if span.start >= offset:
            parts += [text[offset : span.start], f"<{span.kind.upper()}>"]
        offset = max(offset, span.end)
    return "".join([*parts, text[offset:]])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add a ``pii`` column with the ``kind``, ``start`` and ``end`` of each ``find_spans`` match in the full ``text``.

    Null or empty text produces an empty list, and there is no length limit. Rows are processed independently
    without a shuffle, so duplicates are kept and empty input produces empty output. An existing ``pii`` column is
    replaced; all other columns are preserved, including nulls.
    """
    require_columns(docs, ["text"])
    span_type = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
    pii_spans = map_column(
        docs.sparkSession,
        sanitize_text(),
        lambda texts: map(find_spans, texts.to_pylist()),
        pa.list_(span_type),
    )
    return docs.withColumn("pii", pii_spans)


def redact_personal_data(
    docs: DataFrame, kinds: Sequence[str] = PII_KINDS
) -> DataFrame:
    """Replace PII of the given kinds in ``text`` with placeholders, leaving everything else unchanged.

    Null text stays null. Otherwise, rows and columns are handled as in ``find_personal_data``.
    """
    require_columns(docs, ["text"])
    if unknown := set(kinds) - set(PII_KINDS):
        raise InputError(
            f"unknown kinds of personal data: {', '.join(sorted(unknown))}"
        )

    def redact_batch(texts: pa.Array) -> Iterable[str | None]:
        for text in texts.to_pylist():
            yield text and redact(
                text, (span for span in find_spans(text) if span.kind in kinds)
            )

    return docs.withColumn(
        "text",
        map_column(
            docs.sparkSession, F.make_valid_utf8("text"), redact_batch, pa.string()
        ),
    )
