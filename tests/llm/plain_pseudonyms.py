"""Generators of synthetic values in each PII format, with expected pseudonyms from a pure-Python reference."""

import hashlib
import re
from datetime import date, timedelta
from random import Random
from string import ascii_lowercase, digits

DAYS = [date(2001, 1, 1) + timedelta(n) for n in range(365)]


def permute_digits(
    key: str, domain: str, values: list[int], radices: list[int]
) -> list[int]:
    values = list(values)
    key_digest = hashlib.sha256(key.encode()).hexdigest()
    for round_index in range(12):
        seed = f"{key_digest}:{domain}:{round_index}:{radices}:{values[1 - round_index % 2 :: 2]}"
        for position in range(round_index % 2, len(values), 2):
            offset = int(
                hashlib.sha256(f"{seed}:{position}".encode()).hexdigest()[:15], 16
            )
            values[position] = (values[position] + offset) % radices[position]
    return values


def fill_template(template: str, values: list[int]) -> str:
    remaining = iter(values)
    return re.sub("#", lambda _: str(next(remaining)), template)


def luhn_checksum(reversed_digits: list[int]) -> int:
    return (
        sum(
            sum(divmod(digit * (1 + position % 2), 10))
            for position, digit in enumerate(reversed_digits)
        )
        % 10
    )


def card(draw: Random, key: str) -> tuple[str, str]:
    grouped_templates = [
        "#### #### #### ####",
        "####-####-####-####",
        "#### ###### #####",
    ]
    template = draw.choice(["#" * draw.randint(13, 19), *grouped_templates])
    original = [0, *draw.choices(range(10), k=template.count("#") - 1)]
    original[0] = -luhn_checksum(original) % 10
    # Resample if a preceding PIN plus three groups would pass the Luhn check, as that is indistinguishable from a card.
    if luhn_checksum([*original[4:], 4, 3, 2, 1]) == 0:
        return card(draw, key)
    radices = [
        1 if position % 4 == 0 or position == len(original) - 1 else 10
        for position in range(len(original))
    ]
    pseudonym = [
        *permute_digits(
            key,
            "card",
            [digit % radix for digit, radix in zip(original, radices)],
            radices,
        )[:-1],
        original[-1],
    ]
    for position in range(0, len(original) - 1, 4):
        pseudonym[position] = (
            luhn_checksum(original[position : position + 4])
            - luhn_checksum(pseudonym[position : position + 4])
        ) % 10
    return fill_template(template, original[::-1]), fill_template(
        template, pseudonym[::-1]
    )


def account(draw: Random, key: str) -> tuple[str, str]:
    templates = [
        ("BE", " ####" * 3),
        ("ES", " ####" * 5),
        ("NO", " #### #### ###"),
        ("DE", "#" * 18),
    ]
    country, template = draw.choice(templates)

    def format_iban(values: list[int]) -> str:
        check_digits = (
            98
            - int(
                "".join(
                    str(int(char, 36))
                    for char in [*map(str, values), *country, "0", "0"]
                )
            )
            % 97
        )
        return f"{country}{check_digits:02}{fill_template(template, values)}"

    original = draw.choices(range(10), k=template.count("#"))
    return format_iban(original), format_iban(
        permute_digits(key, "iban", original, [10] * len(original))
    )


def phone(draw: Random, key: str) -> tuple[str, str]:
    international_templates = ["+44 ## #### ####", "+33 # ## ## ## ##", "+47 #### ####"]
    template = draw.choice(
        ["###-###-####", "### ### ####", "+1 (###) ###-####", *international_templates]
    )
    original = draw.choices(range(10), k=template.count("#"))
    return fill_template(template, original), fill_template(
        template, permute_digits(key, "phone", original, [10] * len(original))
    )


def social_security_number(draw: Random, key: str) -> tuple[str, str]:
    alphabets = [
        [area for area in range(1, 900) if area != 666],
        range(1, 100),
        range(1, 10_000),
    ]
    original = [draw.randrange(len(alphabet)) for alphabet in alphabets]
    original_and_pseudonym = original, permute_digits(
        key, "ssn", original, list(map(len, alphabets))
    )
    return tuple(
        "{:03}-{:02}-{:04}".format(
            *(alphabet[i] for alphabet, i in zip(alphabets, indices))
        )
        for indices in original_and_pseudonym
    )


def address(draw: Random, key: str) -> tuple[str, str]:
    octet_ranges = draw.choices([range(10), range(10, 100), range(100, 256)], k=4)
    original = [draw.randrange(len(octets)) for octets in octet_ranges]
    original_and_pseudonym = original, permute_digits(
        key, "ipv4", original, list(map(len, octet_ranges))
    )
    return tuple(
        ".".join(str(octets[i]) for octets, i in zip(octet_ranges, indices))
        for indices in original_and_pseudonym
    )


def mail(draw: Random, key: str) -> tuple[str, str]:
    alphabets = (
        [ascii_lowercase] * 3 + ["."] + draw.choices([ascii_lowercase, digits], k=4)
    )
    original = [draw.randrange(len(alphabet)) for alphabet in alphabets]
    original_and_pseudonym = original, permute_digits(
        key, "email", original, list(map(len, alphabets))
    )
    return tuple(
        "".join(alphabet[i] for alphabet, i in zip(alphabets, indices)) + "@example.org"
        for indices in original_and_pseudonym
    )


def day(draw: Random, key: str) -> tuple[str, str]:
    def format_signature(value: date) -> tuple:
        return len(str(value.month)), len(str(value.day)), value.day > 12

    original = draw.choice(DAYS).replace(year=draw.randrange(1900, 2100))
    same_format_days = [
        candidate
        for candidate in DAYS
        if format_signature(candidate) == format_signature(original)
    ]
    values = [
        *divmod(original.year - 1900, 5)[::-1],
        same_format_days.index(original.replace(year=2001)),
    ]
    year_low, year_high, day_index = permute_digits(
        key, "date", values, [5, 40, len(same_format_days)]
    )
    templates = [
        "{0:%Y-%m-%d}",
        "{0:%d.%m.%Y}",
        "{0.month}/{0.day}/{0.year}",
        *["{0:%d/%m/%Y}"] * (original.day > 12),
    ]
    return tuple(
        map(
            draw.choice(templates).format,
            [
                original,
                same_format_days[day_index].replace(
                    year=1900 + year_low + 5 * year_high
                ),
            ],
        )
    )


PSEUDONYM_GENERATORS = [
    card,
    account,
    phone,
    social_security_number,
    address,
    mail,
    day,
]
