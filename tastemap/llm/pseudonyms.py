"""Format-preserving pseudonymization of card numbers, IBANs, phone numbers, SSNs, IP and email addresses, and dates.

A value that passes its format's validation is parsed into a mixed-radix digit vector. A keyed Feistel network
permutes that vector, and the result is formatted with the original separators and recomputed check digits. The
mapping is deterministic across documents and punctuation styles, collision-free, and reversible with the key.
It runs as a single Spark expression, with no lookup table, shuffle or Python UDF.

Every candidate start position is tested, so a match that fails validation never hides an overlapping valid value.
"""

from __future__ import annotations

import hashlib
import re
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from itertools import groupby, starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_join,
    array_max,
    array_position,
    array_remove,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    element_at,
    floor,
    format_string,
    greatest,
    lit,
    lpad,
    pmod,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sequence,
    sha2,
    shiftright,
    size,
    split,
    split_part,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    when,
    zip_with,
)

from tastemap.llm.frames import let, literal_array, with_struct_fields

N_FEISTEL_ROUNDS = 12

_LEAP_DAY = 229

# A value must not touch a digit, underscore or cased letter, except for a trailing ISO time ("T12").
# Uncased letters are allowed because many of those scripts don't put spaces between words.
_VALUE_LOOKAHEAD = r"(?<![\p{{LC}}\p{{N}}_])(?=({})(?!(?!T\d\d)[\p{{LC}}\p{{N}}_]))"

# Country codes by IBAN length.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST",
    26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}


def _with_number_boundaries(pattern: str, separators: str) -> str:
    """Wrap ``pattern`` so that it doesn't match inside a longer number delimited by any of ``separators``."""
    return rf"(?<!\d[{separators}])(?:{pattern})(?![{separators}]\d)"


def _spaced_iban_pattern(length: int, countries: str) -> str:
    n_groups, remainder = divmod(length - 4, 4)
    last_group = f" [A-Z0-9]{{{remainder}}}" if remainder else ""
    return rf"(?:{countries.replace(' ', '|')})\d\d(?: [A-Z0-9]{{4}}){{{n_groups}}}{last_group}"


class PiiFormat(ABC):
    """Base class for PII formats. Formats with the same ``domain`` use the same permutation.

    ``opening`` is a short prefilter regex, and ``pattern`` is only tried where it matches. By default it matches the
    start of a number.
    """

    domain: str
    pattern: str
    opening: str = r"[\d+(]"

    def is_valid(self, value: Column) -> Column:
        """Return whether a match of ``pattern`` is a valid value for this format."""
        return lit(True)

    @abstractmethod
    def read(self, value: Column) -> Column:
        """Parse ``value`` into the digits to permute."""

    def radices(self, value: Column) -> Column:
        """Return the radix of each digit."""
        return array_repeat(lit(10), size(self.read(value)))

    @abstractmethod
    def write(self, value: Column, digits: Column) -> Column:
        """Return ``value`` with its digits replaced by ``digits``."""


class CardNumber(PiiFormat):
    """A card number of 13 to 19 digits, plain or in standard groups, that passes the Luhn check.

    The first digit and the Luhn sum of each four-digit block are preserved. In a longer sequence of groups, the same
    four groups therefore pass the check before and after pseudonymization, which keeps it reversible.
    """

    domain = "card"
    pattern = "|".join(
        [
            _with_number_boundaries(r"\d{13,19}", "."),
            r"\d{4}(?:(?: \d{4}){3}| \d{6} \d{4,5})(?!-\d\d?-\d)",
            _with_number_boundaries(r"\d{4}(?:(?:-\d{4}){3}|-\d{6}-\d{4,5})", "-"),
        ]
    )

    def is_valid(self, value: Column) -> Column:
        return _luhn_sum(reverse(_extract_digits(value))) % 10 == 0

    def read(self, value: Column) -> Column:
        return zip_with(
            reverse(_extract_digits(value)),
            self.radices(value),
            lambda digit, radix: digit % radix,
        )

    def radices(self, value: Column) -> Column:
        positions = sequence(lit(0), size(_extract_digits(value)) - 2)
        return array_append(
            transform(positions, lambda pos: when(pos % 4 == 0, 1).otherwise(10)), 1
        )

    def write(self, value: Column, digits: Column) -> Column:
        def with_check_digits(original: Column) -> Column:
            body = array_append(
                F.slice(digits, 1, size(original) - 1), element_at(original, -1)
            )

            def restore_block_sum(digit: Column, pos: Column) -> Column:
                delta = _luhn_sum(F.slice(original, pos + 1, 4)) - _luhn_sum(
                    F.slice(body, pos + 1, 4)
                )
                return when(pos % 4 == 0, pmod(digit + delta, 10)).otherwise(digit)

            return reverse(transform(body, restore_block_sum))

        return _replace_last_digits(
            value, let(reverse(_extract_digits(value)), with_check_digits)
        )


class BankAccount(PiiFormat):
    """An IBAN with valid check digits.

    The country code and any letters are preserved. For a space-separated IBAN, the country determines the length.
    """

    domain = "iban"
    opening = r"[A-Z]{2}\d\d"
    pattern = "|".join(
        [
            opening + "[A-Z0-9]{11,30}",
            *starmap(_spaced_iban_pattern, _IBAN_COUNTRIES.items()),
        ]
    )

    def is_valid(self, value: Column) -> Column:
        return self._checked(value) == value

    def read(self, value: Column) -> Column:
        return _extract_digits(substr(value, lit(5)))

    def write(self, value: Column, digits: Column) -> Column:
        return let(_replace_last_digits(value, digits), self._checked)

    @staticmethod
    def _checked(value: Column) -> Column:
        def mod97_step(remainder: Column, number: Column) -> Column:
            return (remainder * when(number < 10, 10).otherwise(100) + number) % 97

        country = substring(value, 1, 2)
        account = substr(value, lit(5))
        chars = regexp_extract_all(concat(account, country, lit("00")), lit(r"\w"), 0)
        numbers = transform(chars, lambda char: conv(char, 36, 10).cast("int"))
        remainder = aggregate(numbers, lit(0), mod97_step)
        return format_string("%s%02d%s", country, 98 - remainder, account)


class PhoneNumber(PiiFormat):
    """A phone number with 8 to 15 digits after a plus sign, or ten digits in North American format.

    The country code is preserved. Its length is ambiguous in an unspaced number, so one digit is kept for zones 1
    and 7, and two elsewhere. A space ends the match after eleven digits, or ten for countries with that fixed length.
    """

    domain = "phone"
    pattern = "|".join(
        [
            _with_number_boundaries(
                r"(?:\+1[-. ]?|1[-.])?(?:\(\d{3}\) ?\d{3}[-. ]|\d{3}[-. ]\d{3}[-.])\d{4}",
                "-.",
            ),
            r"\+1[-. ]?\d{3}[-. ]?\d{3}[-. ]?\d{4}",
            r"\d{3} \d{3} \d{4}(?!(?: \d{4}){3}|-\d)",
            r"\+(?:45|47|53|65)(?:[-. ]?\d){8}",
            r"\+[2-9](?:(?:[-. ]| ?\(|\) ?)?\d){7,10}(?:[-.]?\d){0,4}",
        ]
    )

    def read(self, value: Column) -> Column:
        return _extract_digits(
            regexp_replace(value, r"^(?:\+[17]|\+\d\D*\d|1[-.])", "")
        )

    def write(self, value: Column, digits: Column) -> Column:
        return _replace_last_digits(value, digits)


class SocialSecurityNumber(PiiFormat):
    """A valid US SSN: no part is all zeros, and the area number is neither 666 nor 900 or above."""

    domain = "ssn"
    pattern = _with_number_boundaries(
        r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", "-"
    )

    def read(self, value: Column) -> Column:
        area, group, serial = (
            split_part(value, lit("-"), lit(part)).cast("int") for part in (1, 2, 3)
        )
        return array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)

    def radices(self, value: Column) -> Column:
        return lit([898, 99, 9999])

    def write(self, value: Column, digits: Column) -> Column:
        area = digits[0] + 1 + (digits[0] >= 665).cast("int")
        return format_string("%03d-%02d-%04d", area, digits[1] + 1, digits[2] + 1)


class IpAddress(PiiFormat):
    """An IPv4 address with four octets from 0 to 255. The number of digits in each octet is preserved."""

    domain = "ipv4"
    pattern = _with_number_boundaries(
        r"(?:(?:0|[1-9]\d{0,2})\.){3}(?:0|[1-9]\d{0,2})", "."
    )

    def is_valid(self, value: Column) -> Column:
        return array_max(self._octets(value)) <= 255

    def read(self, value: Column) -> Column:
        return transform(
            self._octets(value), lambda octet: octet - self._by_width(octet, 0, 10, 100)
        )

    def radices(self, value: Column) -> Column:
        return transform(
            self._octets(value), lambda octet: self._by_width(octet, 10, 90, 156)
        )

    def write(self, value: Column, digits: Column) -> Column:
        octets = zip_with(
            self._octets(value),
            digits,
            lambda octet, digit: self._by_width(octet, 0, 10, 100) + digit,
        )
        return array_join(octets.cast("array<string>"), ".")

    @staticmethod
    def _octets(value: Column) -> Column:
        return split(value, r"\.").cast("array<int>")

    @staticmethod
    def _by_width(
        octet: Column, one_digit: int, two_digits: int, three_digits: int
    ) -> Column:
        return (
            when(octet < 10, one_digit)
            .when(octet < 100, two_digits)
            .otherwise(three_digits)
        )


class EmailAddress(PiiFormat):
    """An email address.

    ASCII letters and digits in the local part are permuted. Case, other characters and the domain are preserved.
    """

    domain = "email"
    opening = r"[\p{LC}\p{N}_][^ @]{0,79}+@"
    pattern = r"[\p{LC}\p{N}_][\p{LC}\p{N}_.%+-]{0,63}+\p{Lo}{0,16}+@(?:[\p{L}\p{N}-]{1,63}\.){1,8}\p{L}{2,24}"

    def read(self, value: Column) -> Column:
        def to_digit(char: Column) -> Column:
            number = conv(char, 36, 10).cast("int")
            return self._by_class(char, number, number - 10, lit(0))

        return transform(self._mailbox(value), to_digit)

    def radices(self, value: Column) -> Column:
        return transform(
            self._mailbox(value),
            lambda char: self._by_class(char, lit(10), lit(26), lit(1)),
        )

    def write(self, value: Column, digits: Column) -> Column:
        def to_char(char: Column, digit: Column) -> Column:
            letter = F.char(digit + when(char < "a", ord("A")).otherwise(ord("a")))
            return self._by_class(char, digit.cast("string"), letter, char)

        local_part = array_join(zip_with(self._mailbox(value), digits, to_char), "")
        return concat_ws("@", local_part, substring_index(value, "@", -1))

    @staticmethod
    def _mailbox(value: Column) -> Column:
        return split(substring_index(value, "@", 1), "")

    @staticmethod
    def _by_class(char: Column, digit: Column, letter: Column, other: Column) -> Column:
        return (
            when(char.between("0", "9"), digit)
            .when(char.rlike("[A-Za-z]"), letter)
            .otherwise(other)
        )


def _day_equivalence_classes() -> list[list[int]]:
    """Group the days of the year, encoded as 100 * month + day, by field widths and day/month ambiguity.

    The leap day gets its own class.
    """
    classes = {}
    for day in (date(2000, 1, 1) + timedelta(n) for n in range(366)):
        month_day = 100 * day.month + day.day
        classes.setdefault(
            (day.month > 9, day.day > 9, day.day > 12, month_day == _LEAP_DAY), []
        ).append(month_day)
    return list(classes.values())


class CalendarDate(PiiFormat):
    """A date from 1900 to 2099, with or without zero padding, that maps to another date in the same layout.

    Month and day keep their widths, days above 12 stay above 12, and leap days map to leap days. A pseudonym
    therefore has the same length as the original and is parsed with the same field order.
    """

    domain = "date"

    def __init__(self, layout: str) -> None:
        self.fields = re.split(r"\W", layout)
        self.separator = re.search(r"\W", layout)[0]
        field_patterns = (
            r"\d{4}" if field == "yyyy" else r"\d\d?" for field in self.fields
        )
        self.pattern = _with_number_boundaries(
            f"[{self.separator}]".join(field_patterns), self.separator
        )

    def is_valid(self, value: Column) -> Column:
        parsed = concat_ws(
            "-", *[self._field(value, field) for field in ("yyyy", "MM", "dd")]
        ).try_cast("date")
        return F.year(parsed).between(1900, 2099)

    def read(self, value: Column) -> Column:
        year = self._field(value, "yyyy").cast("int")
        year_idx = self._if_leap_day(value, shiftright(year - 1904, 2), year - 1900)
        radix = self.radices(value)[0]
        day_idx = array_position(self._alike(value), self._day(value)) - 1
        return array(year_idx % radix, floor(year_idx / radix), day_idx).cast(
            "array<int>"
        )

    def radices(self, value: Column) -> Column:
        return self._if_leap_day(
            value, lit([7, 7, 1]), array(lit(5), lit(40), size(self._alike(value)))
        )

    def write(self, value: Column, digits: Column) -> Column:
        year_idx = digits[0] + digits[1] * self.radices(value)[0]
        month_day = self._alike(value)[digits[2]]
        year = self._if_leap_day(value, 1904 + 4 * year_idx, 1900 + year_idx)
        parts = {"yyyy": year, "MM": floor(month_day / 100), "dd": month_day % 100}
        padded = [
            lpad(parts[name].cast("string"), F.length(self._field(value, name)), "0")
            for name in self.fields
        ]
        return concat_ws(self.separator, *padded)

    def _field(self, value: Column, field: str) -> Column:
        return split_part(value, lit(self.separator), lit(self.fields.index(field) + 1))

    def _day(self, value: Column) -> Column:
        return 100 * self._field(value, "MM").cast("int") + self._field(
            value, "dd"
        ).cast("int")

    def _alike(self, value: Column) -> Column:
        classes = literal_array(_day_equivalence_classes(), "array<int>")
        return F.filter(classes, lambda days: array_contains(days, self._day(value)))[0]

    def _if_leap_day(self, value: Column, then: Column, otherwise: Column) -> Column:
        return when(self._day(value) == _LEAP_DAY, then).otherwise(otherwise)


PII_FORMATS = (
    EmailAddress(),
    BankAccount(),
    CardNumber(),
    PhoneNumber(),
    SocialSecurityNumber(),
    IpAddress(),
    *map(
        CalendarDate,
        ["yyyy-MM-dd", "yyyy/MM/dd", "dd.MM.yyyy", "MM/dd/yyyy", "dd/MM/yyyy"],
    ),
)


def pseudonymize(
    documents: DataFrame, key: str, formats: Sequence[PiiFormat] = PII_FORMATS
) -> DataFrame:
    """Replace every valid PII value in ``text`` with a pseudonym, and add the count as ``n_pseudonyms``.

    The rest of the text, including invalid values, and its length are preserved. Null and empty texts are unchanged
    with a count of 0, and long texts are scanned in full. When values overlap, the leftmost is replaced. When several
    formats match, the first that validates is used. Rows are processed independently, so duplicate rows get the same
    result and empty input gives empty output. Other columns are passed through.

    A digest of ``key`` appears in the query plan, so treat plans and event logs as being as sensitive as the key.
    """
    return with_struct_fields(
        documents, _replace_pii(col("text"), key, formats, direction=1)
    )


def depseudonymize(
    documents: DataFrame, key: str, formats: Sequence[PiiFormat] = PII_FORMATS
) -> DataFrame:
    """Reverse :func:`pseudonymize`, given the same key and formats."""
    return with_struct_fields(
        documents, _replace_pii(col("text"), key, formats, direction=-1)
    )


def derive_key_from_texts(documents: DataFrame) -> str:
    """Derive a fallback key by hashing all texts in the corpus, including their PII.

    The key is independent of row order and partitioning. Recovering it from the pseudonymized corpus requires
    guessing all replaced values at once, which is feasible only if there are very few. Duplicate texts each
    contribute and nulls are ignored. An empty DataFrame also yields a key.
    """
    digests = documents.select(sha2("text", 256).alias("digest"))
    chunks = [
        conv(substring("digest", start, 16), 16, 10).cast("decimal(28, 0)")
        for start in range(1, 64, 16)
    ]
    return ":".join(
        str(total or 0) for total in digests.agg(*map(F.sum, chunks)).first()
    )


def feistel_permute(
    digits: Column, radices: Column, key: Column, direction: int = 1
) -> Column:
    """Apply a keyed permutation to a mixed-radix digit vector, or its inverse if ``direction`` is -1.

    The even and odd positions form the two Feistel halves. Each round shifts one half by a SHA-256 hash of the other.
    """

    def apply_round(state: Column, round_idx: Column) -> Column:
        def shift_half(seed: Column) -> Column:
            def shift_digit(digit: Column, position: Column) -> Column:
                digest = sha2(concat_ws(":", seed, position), 256)
                offset = conv(substring(digest, 1, 15), 16, 10).cast("long")
                shifted = pmod(digit + direction * offset, radices[position]).cast(
                    "int"
                )
                return when(position % 2 == round_idx % 2, shifted).otherwise(digit)

            return transform(state, shift_digit)

        other_half = F.filter(state, lambda _, position: position % 2 != round_idx % 2)
        return let(
            concat_ws(
                ":", key, round_idx, radices.cast("string"), other_half.cast("string")
            ),
            shift_half,
        )

    return aggregate(
        lit(list(range(N_FEISTEL_ROUNDS))[::direction]),
        digits.cast("array<int>"),
        apply_round,
    )


def _replace_pii(
    text: Column, key: str, formats: Sequence[PiiFormat], direction: int
) -> Column:
    if not key or not formats:
        raise ValueError("pseudonyms need a key and at least one format")
    key_digest = hashlib.sha256(key.encode()).hexdigest()
    pattern = _VALUE_LOOKAHEAD.format(_build_alternation_pattern(formats))

    def dispatch(
        format_idx: Column, build_expr: Callable[[PiiFormat], Column]
    ) -> Column:
        return coalesce(
            *[
                when(format_idx == index, build_expr(fmt))
                for index, fmt in enumerate(formats)
            ]
        )

    def detect_format(value: Column, segment: Column) -> Column:
        candidates = [
            when(value.rlike(f"^(?:{fmt.pattern})$"), when(fmt.is_valid(value), index))
            for index, fmt in enumerate(formats)
        ]
        return struct(
            value.alias("value"),
            coalesce(*candidates).alias("format"),
            segment.alias("stretch"),
        )

    def build_replacement(match: Column) -> Column:
        value = match["value"]
        format_idx = match["format"]
        digits = dispatch(format_idx, lambda fmt: fmt.read(value))
        domain_key = lit([f"{key_digest}:{fmt.domain}" for fmt in formats])[format_idx]
        radices = dispatch(format_idx, lambda fmt: fmt.radices(value))
        permuted = let(
            radices,
            lambda bound_radices: feistel_permute(
                digits, bound_radices, domain_key, direction
            ),
        )
        return let(
            permuted,
            lambda new_digits: dispatch(
                format_idx, lambda fmt: fmt.write(value, new_digits)
            ),
        )

    def rewrite_segment(match: Column, overlap: Column) -> Column:
        is_selected = (overlap == 0) & match["format"].isNotNull()
        suffix = substr(
            match["stretch"],
            when(is_selected, F.length(match["value"])).otherwise(overlap) + 1,
        )
        return struct(
            _concat_strings(when(is_selected, build_replacement(match)), suffix).alias(
                "text"
            ),
            is_selected.alias("is_taken"),
        )

    def rewrite_text(values: Column, segments: Column) -> Column:
        def join_parts(parts: Column) -> Column:
            n_replaced = size(array_remove(parts["is_taken"], False)).cast("long")
            joined = concat(substr(segments[0], lit(2)), array_join(parts["text"], ""))
            return struct(
                when(n_replaced > 0, joined).otherwise(text).alias("text"),
                n_replaced.alias("n_pseudonyms"),
            )

        matches = zip_with(values, F.slice(segments, 2, size(segments)), detect_format)
        return let(
            let(
                matches,
                lambda found: zip_with(found, _overlap_lengths(found), rewrite_segment),
            ),
            join_parts,
        )

    def rewrite_if_matched(values: Column) -> Column:
        unchanged = struct(
            text.alias("text"), lit(0).cast("long").alias("n_pseudonyms")
        )
        rewritten = let(
            split(padded, pattern), lambda segments: rewrite_text(values, segments)
        )
        return when(size(values) == 0, unchanged).otherwise(rewritten)

    # The text is split at every candidate start. Prepend a space, or a split at position 0 would be dropped.
    padded = _concat_strings(lit(" "), text)
    return let(regexp_extract_all(padded, lit(pattern), 1), rewrite_if_matched)


def _build_alternation_pattern(formats: Sequence[PiiFormat]) -> str:
    """Join the patterns into an ordered alternation. Adjacent formats with the same ``opening`` share a lookahead."""
    groups = groupby(formats, lambda fmt: fmt.opening)
    return "|".join(
        f"(?={opening})(?:{'|'.join(fmt.pattern for fmt in group)})"
        for opening, group in groups
    )


def _overlap_lengths(matches: Column) -> Column:
    """Select valid matches left to right, and return how many characters of each match an earlier selection covers."""

    def step(acc: Column, match: Column) -> Column:
        match_length = when(
            match["format"].isNotNull(), F.length(match["value"])
        ).otherwise(0)
        carry = when(acc["n"] > 0, acc["n"]).otherwise(match_length) - F.length(
            match["stretch"]
        )
        # Accumulate the lengths in a string, which is much cheaper to append to than an array.
        overlaps = concat_ws(" ", acc["all"], acc["n"])
        return struct(greatest(carry, lit(0)).alias("n"), overlaps.alias("all"))

    initial = struct(lit(0).alias("n"), lit(None).cast("string").alias("all"))
    return coalesce(split(aggregate(matches, initial, step)["all"], " "), array()).cast(
        "array<int>"
    )


def _concat_strings(left: Column, right: Column) -> Column:
    return concat_ws("", left, right)


def _extract_digits(value: Column) -> Column:
    return regexp_extract_all(value, lit(r"\d"), 0).cast("array<int>")


def _replace_last_digits(value: Column, digits: Column) -> Column:
    """Replace the trailing digits of ``value`` with ``digits``, leaving all other characters in place."""
    leading = let(
        _extract_digits(value),
        lambda original: F.slice(original, 1, size(original) - size(digits)),
    )
    return array_join(
        zip_with(split(value, r"\d"), concat(leading, digits), _concat_strings), ""
    )


def _luhn_sum(reversed_digits: Column) -> Column:
    def luhn_term(digit: Column, position: Column) -> Column:
        return (
            when(position % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    return aggregate(
        transform(reversed_digits, luhn_term), lit(0), lambda acc, x: acc + x
    )
