"""Replace personally identifiable information (PII) with keyed, format-preserving pseudonyms.

Each value is encoded as an index into the valid values of its format, permuted by a Feistel network, and formatted
with its original separators. No mapping table is stored, so no shuffle is needed.
"""

from __future__ import annotations

import hashlib
import math
import re
import unicodedata
from collections.abc import Callable, Collection, Sequence
from datetime import MAXYEAR, MINYEAR, date
from functools import partial
from ipaddress import IPv6Address

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.llm.frames import map_slices, with_struct_fields

FEISTEL_ROUNDS = 10
# Leading digits (major industry identifiers) used by card networks.
_CARD_INDUSTRY_DIGITS = "234568"
# Keywords that indicate a card or account number, and how many preceding characters to search for them.
_ACCOUNT_KEYWORD_PATTERN = re.compile(
    "card|account|acct|visa|amex|karte|konto|carte|compte|tarjeta|cuenta|卡号|账号",
    re.IGNORECASE,
)
_KEYWORD_LOOKBACK = 40
# Valid area, group and serial numbers of a US Social Security number.
_SSN_FIELD_RANGES = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)
# Valid IPv4 octet values, keyed by digit count.
_OCTET_RANGES_BY_LENGTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
_FINDINGS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
)


class KeyedPermutation:
    """A keyed permutation of any finite domain, with no fixed points.

    A Feistel network with cycle walking (Black and Rogaway, 2002) defines a secret ordering of the domain.
    Each value maps to its successor in that ordering, so it never maps to itself.
    """

    def __init__(self, key: str | bytes, inverse: bool = False):
        self._key = hashlib.sha256(
            key.encode() if isinstance(key, str) else key
        ).digest()
        self._shift = -1 if inverse else 1

    def __call__(
        self, domain: str, values: Sequence, choices: Sequence[Sequence]
    ) -> list:
        """Permute a tuple as a single mixed-radix number, where ``values[i]`` is one of ``choices[i]``."""
        number = 0
        for value, options in zip(values, choices, strict=True):
            number = number * len(options) + options.index(value)
        number = self.of_number(domain, number, math.prod(map(len, choices)))
        permuted = []
        for options in reversed(choices):
            number, index = divmod(number, len(options))
            permuted.append(options[index])
        return permuted[::-1]

    def of_digits(self, domain: str, digits: str) -> str:
        return str(self.of_number(domain, int(digits), 10 ** len(digits))).zfill(
            len(digits)
        )

    def of_number(self, domain: str, number: int, size: int) -> int:
        rounds = range(FEISTEL_ROUNDS)
        position = self._walk(domain, number, size, rounds)
        return self._walk(domain, (position + self._shift) % size, size, rounds[::-1])

    def _walk(self, domain: str, number: int, size: int, rounds: range) -> int:
        half_bits = ((size - 1).bit_length() + 1) // 2
        while True:
            left, right = divmod(number, 1 << half_bits)
            for round_index in rounds:
                digest = hashlib.blake2b(
                    f"{domain}|{size}|{round_index}|{right}".encode(), key=self._key
                ).digest()
                left, right = right, left ^ int.from_bytes(digest) % (1 << half_bits)
            if (number := right << half_bits | left) < size:
                return number


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _replace_digits(value: str, digits: str) -> str:
    replacements = iter(digits)
    return re.sub("[0-9]", lambda _: next(replacements), value)


def _luhn_remainder(digits: str) -> int:
    return (
        sum(
            sum(divmod(int(digit) << position % 2, 10))
            for position, digit in enumerate(reversed(digits))
        )
        % 10
    )


def _pseudonymize_long_number(value: str, permute: KeyedPermutation) -> str:
    """Permute the inner digits, keeping the first and choosing the last to preserve the Luhn check result."""
    body = (digits := _extract_digits(value))[0] + permute.of_digits(
        f"number {digits[0]}", digits[1:-1]
    )
    return _replace_digits(
        value, f"{body}{(_luhn_remainder(digits) - _luhn_remainder(body + '0')) % 10}"
    )


def _is_card(value: str) -> bool:
    return value[0] in _CARD_INDUSTRY_DIGITS and not _luhn_remainder(
        _extract_digits(value)
    )


def _pseudonymize_card(value: str, permute: KeyedPermutation) -> str | None:
    return _pseudonymize_long_number(value, permute) if _is_card(value) else None


def _pseudonymize_account(value: str, permute: KeyedPermutation) -> str | None:
    return None if _is_card(value) else _pseudonymize_long_number(value, permute)


def _may_be_account(value: str, text_before: str) -> bool:
    """Return whether the number follows an account keyword or looks like a mistyped 16-digit card number.

    Without a keyword, numbers starting with 0 or 1 are excluded because they may be microsecond timestamps.
    """
    return bool(
        _ACCOUNT_KEYWORD_PATTERN.search(text_before)
        or re.fullmatch("[2-9][0-9]{15}", _extract_digits(value))
    )


def _iban_check_digits(value: str) -> str:
    rotated = f"{value[4:]}{value[:2]}00".replace(" ", "")
    return (
        f"{98 - int(''.join(str(int(character, 36)) for character in rotated)) % 97:02}"
    )


def _pseudonymize_iban(value: str, permute: KeyedPermutation) -> str | None:
    if value[2:4] != _iban_check_digits(value) or not (
        digits := _extract_digits(value[4:])
    ):
        return None
    permuted = value[:4] + _replace_digits(
        value[4:], permute.of_digits(value[:2], digits)
    )
    return permuted[:2] + _iban_check_digits(permuted) + permuted[4:]


def _pseudonymize_ssn(value: str, permute: KeyedPermutation) -> str | None:
    fields = [int(field) for field in re.split("[ -]", value)]
    if all(field in options for field, options in zip(fields, _SSN_FIELD_RANGES)):
        return _replace_digits(
            value, "{:03}{:02}{:04}".format(*permute("ssn", fields, _SSN_FIELD_RANGES))
        )
    return None


def _pseudonymize_ipv4(value: str, permute: KeyedPermutation) -> str | None:
    octets = [int(octet) for octet in value.split(".")]
    if max(octets) > 255:
        return None
    permuted = permute(
        "ip", octets, [_OCTET_RANGES_BY_LENGTH[len(str(octet))] for octet in octets]
    )
    return ".".join(
        str(new).zfill(len(old)) for old, new in zip(value.split("."), permuted)
    )


def _pseudonymize_ipv6(value: str, permute: KeyedPermutation) -> str | None:
    """Permute an address, keeping the first group and leading zeros so that abbreviated forms map consistently."""
    try:
        IPv6Address(value)
    except ValueError:
        return None
    groups = re.findall(group_pattern := "[1-9A-Fa-f][0-9A-Fa-f]*", value[4:])
    choices = [range(16 ** (len(group) - 1), 16 ** len(group)) for group in groups]
    permuted = iter(permute("ipv6", [int(group, 16) for group in groups], choices))
    suffix = re.sub(
        group_pattern,
        lambda _: format(next(permuted), "X" if value.isupper() else "x"),
        value[4:],
    )
    return value[:4] + suffix if groups else None


def _pseudonymize_phone(value: str, permute: KeyedPermutation) -> str | None:
    """Permute only the last ten digits, so a number maps consistently with or without its country code."""
    if not 8 <= len(digits := _extract_digits(value)) <= 15:
        return None
    prefix_length = max(len(digits) - 10, int(value.startswith("+")))
    return _replace_digits(
        value,
        digits[:prefix_length] + permute.of_digits("phone", digits[prefix_length:]),
    )


def _pseudonymize_date(value: str, permute: KeyedPermutation, era: range) -> str | None:
    """Permute a date, parsing it day-first unless it starts with the year or is only valid month-first."""

    def get_ambiguity(day: date) -> tuple[bool, bool]:
        return day.day > 12, day.day == day.month

    first, separator, second, _, third = re.split("([-./])", value)
    order = "ymd" if len(first) == 4 else "dmy" if int(second) <= 12 else "mdy"
    parts = dict(zip(order, map(int, (first, second, third))))
    try:
        original = permuted = date(parts["y"], parts["m"], parts["d"])
    except ValueError:
        return None
    start_year = original.year - (original.year - era.start) % len(era)
    earliest = date(max(start_year, MINYEAR), 1, 1)
    latest = date(min(start_year + len(era) - 1, MAXYEAR), 12, 31)
    ordinals = range(earliest.toordinal(), latest.toordinal() + 1)
    # Preserve day/month ambiguity so the pseudonym is parsed in the same field order as the original in every format.
    while permuted == original or get_ambiguity(permuted) != get_ambiguity(original):
        permuted = date.fromordinal(
            *permute("date", [permuted.toordinal()], [ordinals])
        )
    formatted = {
        "y": f"{permuted.year:04}",
        "m": f"{permuted.month:02}",
        "d": f"{permuted.day:02}",
    }
    return separator.join(formatted[part] for part in order)


def _get_alphabet(character: str) -> str:
    """Return the characters with the same Unicode category and 128-code-point block, e.g. lowercase ASCII letters."""
    block_start = ord(character) & ~0x7F
    category = unicodedata.category(character)
    return "".join(
        other
        for other in map(chr, range(block_start, block_start + 0x80))
        if unicodedata.category(other) == category
    )


def _pseudonymize_name(domain: str, name: str, permute: KeyedPermutation) -> str:
    """Permute letters and digits in blocks of 64, preserving punctuation and ASCII capitalization."""
    normalized = [c.lower() if c.isascii() else c for c in name if c.isalnum()]
    permuted = []
    for start in range(0, len(normalized), 64):
        permuted += permute(
            domain,
            block := normalized[start : start + 64],
            list(map(_get_alphabet, block)),
        )
    replacements = iter(permuted)
    return "".join(
        (
            next(replacements).upper()
            if "A" <= c <= "Z"
            else next(replacements) if c.isalnum() else c
        )
        for c in name
    )


def _pseudonymize_email(value: str, permute: KeyedPermutation) -> str:
    mailbox, host = value.split("@")
    domain_name, _, tld = host.rpartition(".")
    return f"{_pseudonymize_name('mailbox', mailbox, permute)}@{_pseudonymize_name('host', domain_name, permute)}.{tld}"


# A number may be adjacent to a word, but must not be part of a longer number, a decimal or a hexadecimal string.
_NUMBER_START = r"(?<![0-9]\.)" + "".join(
    f"(?<![0-9][A-Fa-f]{{{num_letters}}})" for num_letters in range(5)
)
_NUMBER_END = r"(?![A-Fa-f]{0,4}[0-9]|\.[0-9])"
# These scripts have no spaces between words, so a switch to or from them marks the boundary of an email address.
_CJK_RANGES = r"\u3040-\u30ff\u3400-\u9fff"
_MAILBOX_CHAR_PATTERN = rf"(?:[^\W{_CJK_RANGES}]|[.%+-])"


def _number(*patterns: str) -> str:
    return f"{_NUMBER_START}(?:{'|'.join(patterns)}){_NUMBER_END}"


_LONG_NUMBER_PATTERN = _number(
    "[0-9]{13,19}", "[0-9]{4}(?:[ -][0-9]{4}){3}", "[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5}"
)
_DATE_PATTERNS = ("[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}", "[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}")
# Maps each PII kind to its regex and the function that pseudonymizes a valid value. The first valid match wins.
PII_FORMATS: dict[str, tuple[str, Callable[..., str | None]]] = {
    "email": (
        rf"(?:(?<!{_MAILBOX_CHAR_PATTERN}){_MAILBOX_CHAR_PATTERN}++|(?<![{_CJK_RANGES}])[{_CJK_RANGES}]++)"
        rf"@(?:[\w-]++\.)+(?:[^\W\d_{_CJK_RANGES}]{{2,}}|[{_CJK_RANGES}]{{2,}})",
        _pseudonymize_email,
    ),
    "iban": (
        _number(
            "[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9]{1,3})?)(?![A-Z])"
        ),
        _pseudonymize_iban,
    ),
    "card": (_LONG_NUMBER_PATTERN, _pseudonymize_card),
    "account": (_LONG_NUMBER_PATTERN, _pseudonymize_account),
    "ssn": (
        _number("[0-9]{3}-[0-9]{2}-[0-9]{4}", "[0-9]{3} [0-9]{2} [0-9]{4}"),
        _pseudonymize_ssn,
    ),
    "ip": (_number(r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}"), _pseudonymize_ipv4),
    "ipv6": (
        "(?ai:(?<![0-9a-z])(?:[23][0-9a-f]|f[c-e])[0-9a-f]{2}(?:::?[0-9a-f]{1,4}){1,7}(?:::)?(?![0-9a-z]))",
        _pseudonymize_ipv6,
    ),
    "date": (
        _number(
            *(
                pattern.replace("/", separator)
                for pattern in _DATE_PATTERNS
                for separator in ("/", "-", r"\.")
            )
        ),
        _pseudonymize_date,
    ),
    "phone": (
        _number(
            r"(?:\+1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}",
            r"\+[0-9]{1,3}(?: ?\([0-9]{1,4}\))?(?:[ .-]?[0-9]){5,12}",
        ),
        _pseudonymize_phone,
    ),
}
# Lookahead for the start of every kind except email. Checking it first avoids trying each pattern at every letter.
_NUMERIC_START = r"(?=[0-9+(]|[A-Z]{2}[0-9]|[Ff]...:)"


def pseudonymize(
    docs: DataFrame,
    key: str | bytes,
    kinds: Collection[str] = tuple(PII_FORMATS),
    inverse: bool = False,
    era: range = range(1900, 2100),
) -> DataFrame:
    """Pseudonymize PII in ``text`` and add a ``pii`` column with the ``(kind, start, end)`` of each pseudonym.

    For a given ``key``, equal values get equal pseudonyms across documents and runs, regardless of separators,
    and distinct values get distinct pseudonyms. Validity is preserved: cards pass the Luhn check and IBANs pass
    their checksum. A date stays within the years of ``era``, or within the earlier or later span of the same length
    that contains it. Any other card-length number is treated as an ``account`` if it follows a keyword such as "card"
    or looks like a mistyped card, which timestamps and ISBNs do not. Invalid values and null texts are unchanged.

    Positions are in code points. Lengths are preserved, except that days and months are padded to two digits.
    ``inverse`` restores the original values, so the key is as sensitive as the data itself.
    """
    if unknown := set(kinds) - PII_FORMATS.keys():
        raise ValueError(f"Unknown kinds of personal data: {sorted(unknown)}")
    permute = KeyedPermutation(key, inverse)
    regexes = {
        kind: re.compile(pattern)
        for kind, (pattern, _) in PII_FORMATS.items()
        if kind in kinds
    }
    handlers = {kind: handler for kind, (_, handler) in PII_FORMATS.items()} | {
        "date": partial(_pseudonymize_date, era=era)
    }
    numeric_pattern = "|".join(
        regex.pattern for kind, regex in regexes.items() if kind != "email"
    )
    candidate_regex = re.compile(
        f"{_NUMERIC_START}(?:{numeric_pattern})|{PII_FORMATS['email'][0]}"
    )

    def pseudonymize_text(text: str) -> tuple[str, list[tuple[str, int, int]]]:
        parts = []
        findings = []
        input_pos = 0
        output_pos = 0
        search_pos = 0
        while candidate := candidate_regex.search(text, search_pos):
            search_pos = (start := candidate.start()) + 1
            for kind, regex in regexes.items():
                if not (match := regex.match(text, start)):
                    continue
                is_eligible = kind != "account" or _may_be_account(
                    match[0], text[max(input_pos, start - _KEYWORD_LOOKBACK) : start]
                )
                if is_eligible and (pseudonym := handlers[kind](match[0], permute)):
                    parts += text[input_pos:start], pseudonym
                    output_pos += start - input_pos + len(pseudonym)
                    findings.append((kind, output_pos - len(pseudonym), output_pos))
                    search_pos = input_pos = match.end()
                    break
        return "".join([*parts, text[input_pos:]]), findings

    def pseudonymize_batch(texts: pa.Array) -> pa.Array:
        may_contain_pii = pc.match_substring_regex(texts, "[0-9@]").to_pylist()
        results, findings = zip(
            *(
                pseudonymize_text(t) if should_scan else (t, [])
                for t, should_scan in zip(texts.to_pylist(), may_contain_pii)
            )
        )
        columns = [pa.array(results, pa.string()), pa.array(findings, _FINDINGS_TYPE)]
        return pa.StructArray.from_arrays(columns, ["text", "pii"])

    schema = "text string, pii array<struct<kind: string, start: int, end: int>>"
    return with_struct_fields(
        docs, map_slices(F.col("text"), pseudonymize_batch, schema)
    )
