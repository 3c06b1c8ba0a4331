"""PII formats for pseudonymization: how each is matched, validated, encoded and decoded.

Every method takes and returns Column expressions. ``value`` is a match of the format's pattern.
Values are encoded as symbols without their punctuation, so differently formatted occurrences of a
number or date get the same pseudonym, each in its original formatting.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwatch.llm.columns import let, long_array
from tillwatch.llm.feistel import symbol

# Code point ranges, given by first and last character. A character is replaced within its range.
_ALPHABETS = "09 AZ az ÀÖ àö ØÞ øþ Āſ ΑΡ αρ ΣΩ σω АЯ ая"

# Country codes from the IBAN registry, keyed by IBAN length.
IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}

# Two-digit calling codes, keyed by the maximum length of a standard national number.
PHONE_LENGTHS = {
    8: "45 47 65",
    9: "27 31 32 33 34 36 40 41 46 48 51 56 61 66",
    10: "20 30 44 52 57 63 74 77 78 79 81 82 90 91 92",
    11: "55 86",
}

_PHONE_DIGIT = r"(?:(?:[ .-]| ?\(|\) ?)?\d)"


class PiiFormat(ABC):
    """Base PII format. ``pattern`` must have no capturing groups and match a bounded length."""

    kind: str
    pattern: str

    def valid(self, value: Column) -> Column:
        """Return whether a regex match is a valid value of this format."""
        return F.lit(True)

    def parts(self, match: Column) -> Column:
        """Split a match of any format into values and surrounding text; null means no split."""
        return F.lit(None).cast("array<string>")

    @abstractmethod
    def symbols(self, value: Column) -> Column:
        """Encode the sensitive part of the value as an array of symbols."""

    @abstractmethod
    def written(self, value: Column, digits: Column) -> Column:
        """Rebuild the value with its symbols replaced by ``digits``."""


def _split_chars(text: Column) -> Column:
    return F.split(text, "")


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _decimal_symbols(digits: Column) -> Column:
    return F.transform(_split_chars(digits), lambda digit: symbol(digit, 10))


def _joined(digits: Column) -> Column:
    return F.array_join(digits.cast("array<string>"), "")


def _replace_alphanumeric_suffix(value: Column, suffix: Column) -> Column:
    """Replace the trailing alphanumeric characters with ``suffix``, preserving punctuation."""

    def replace_char(char: Column, index: Column, suffix: Column) -> Column:
        from_end = F.regexp_count(F.substr(value, index + 1), F.lit(r"\w"))
        in_suffix = char.rlike(r"\w") & (from_end <= F.length(suffix))
        return F.when(in_suffix, F.substr(suffix, -from_end, F.lit(1))).otherwise(char)

    return let(
        suffix,
        lambda s: F.array_join(
            F.transform(_split_chars(value), lambda c, i: replace_char(c, i, s)), ""
        ),
    )


def _alphabet_range(char: Column) -> Column:
    """Return the first and last character of the alphabet containing ``char``, or null."""
    alphabets = F.split(F.lit(_ALPHABETS), " ")
    return F.get(
        F.filter(alphabets, lambda a: char.between(a.substr(1, 1), a.substr(2, 1))), 0
    )


def _text_symbols(text: Column) -> Column:
    """Encode each digit or letter as its offset within its own alphabet, regardless of case."""

    def encode_char(char: Column, alphabet: Column) -> Column:
        first = F.ascii(alphabet)
        last = F.ascii(alphabet.substr(-1, 1))
        return symbol(F.ascii(char) - first, last - first + 1)

    return F.transform(
        _split_chars(text),
        lambda c: let(F.coalesce(_alphabet_range(c), c), lambda a: encode_char(c, a)),
    )


def _decode_text(text: Column, digits: Column) -> Column:
    def decode_char(char: Column, index: Column) -> Column:
        hex_code = F.lpad(F.hex(F.ascii(_alphabet_range(char)) + digits[index]), 4, "0")
        return F.coalesce(F.decode(F.unhex(hex_code), "UTF-16BE"), char)

    return F.array_join(F.transform(_split_chars(text), decode_char), "")


class Email(PiiFormat):
    """An email address in any cased script. Replaces the local part and preserves the domain."""

    kind = "email"

    _LETTERS = r"A-Za-z\p{Lu}\p{Ll}"
    pattern = (
        rf"[\w{_LETTERS}][\w.%+'’{_LETTERS}\p{{M}}-]{{0,63}}+"
        rf"@(?:[{_LETTERS}\p{{M}}\d-]{{1,63}}\.){{1,8}}[{_LETTERS}]{{2,24}}"
    )

    def symbols(self, value: Column) -> Column:
        return _text_symbols(F.substring_index(value, "@", 1))

    def written(self, value: Column, digits: Column) -> Column:
        local_part = _decode_text(F.substring_index(value, "@", 1), digits)
        return F.concat_ws("@", local_part, F.substring_index(value, "@", -1))


def _iban_pattern(length: int, countries: str) -> str:
    groups, remainder = divmod(length - 4, 4)
    spaced = rf"(?: [A-Z\d]{{4}}){{{groups}}}" + (
        rf" [A-Z\d]{{{remainder}}}" if remainder else ""
    )
    return rf"(?:{'|'.join(countries.split())})\d\d(?:[A-Z\d]{{{length - 4}}}|{spaced})"


class Iban(PiiFormat):
    """An IBAN that passes the mod-97 check. Pseudonyms keep the country code and remain valid.

    The country code determines the length, so a trailing amount or currency is not matched.
    """

    kind = "iban"

    _ANY_COUNTRY = (
        r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: [A-Z\d]{1,3})?)"
    )
    _BY_COUNTRY = "|".join(_iban_pattern(*entry) for entry in IBAN_LENGTHS.items())
    pattern = rf"(?=[A-Z]{{2}}\d\d)(?:{_BY_COUNTRY}|{_ANY_COUNTRY})"

    @staticmethod
    def _account(value: Column) -> Column:
        return F.replace(F.substring(value, 5, 40), F.lit(" "))

    @staticmethod
    def _remainder(text: Column) -> Column:
        def update_remainder(remainder: Column, char: Column) -> Column:
            number = F.conv(char, 36, 10).cast("int")
            return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97

        return F.aggregate(_split_chars(text), F.lit(0), update_remainder)

    def valid(self, value: Column) -> Column:
        remainder = self._remainder(
            F.concat(self._account(value), F.substring(value, 1, 4))
        )
        return F.substring(value, 3, 2).between("02", "98") & (remainder == 1)

    def symbols(self, value: Column) -> Column:
        return _text_symbols(self._account(value))

    def written(self, value: Column, digits: Column) -> Column:
        def add_check_digits(account: Column) -> Column:
            remainder = self._remainder(
                F.concat(account, F.substring(value, 1, 2), F.lit("00"))
            )
            return F.format_string("%02d%s", 98 - remainder, account)

        return _replace_alphanumeric_suffix(
            value, let(_decode_text(self._account(value), digits), add_check_digits)
        )


class Card(PiiFormat):
    """A payment card number. Pseudonyms preserve the first digit and the Luhn remainder.

    It must start with 2 to 6 and pass the Luhn check, unless it has the standard 16 digits: a
    mistyped number still identifies the card. Valid numbers stay valid and invalid ones invalid.

    In a longer sequence of four-digit groups, card numbers start at the first group that is not a
    year and yields a valid number. An adjacent non-year group can form a valid number with a
    pseudonym by chance, in which case that pseudonym cannot be reversed in that context.
    """

    kind = "card"
    pattern = (
        r"\d{4}(?:\d{9,15}|(?: \d{4}){3,255}|(?:-\d{4}){3,255}| \d{6} \d{4,5}|-\d{6}-\d{4,5})"
        r"(?!\.\d)(?<! \d{4}(?=[-/]\d\d?[-/]\d|-\d{4}-))"
    )

    @staticmethod
    def _luhn(digits: Column) -> Column:
        doubled = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
        terms = F.transform(
            _split_chars(F.reverse(digits)).cast("array<int>"),
            lambda digit, index: F.when(index % 2 == 1, doubled[digit]).otherwise(
                digit
            ),
        )
        return F.aggregate(terms, F.lit(0), lambda total, term: total + term) % 10

    def parts(self, match: Column) -> Column:
        # Including separators, a group is 5 characters long and a card number is 20.
        num_groups = ((F.length(match) + 1) / 5).cast("int")

        def sort_key(offset: Column) -> Column:
            card = F.substr(match, 5 * offset + 1, F.lit(19))
            is_valid = card.rlike("^[2-6]") & (self._luhn(_extract_digits(card)) == 0)
            return F.struct(
                card.rlike("^(?:19|20)"), ~is_valid, offset.alias("skipped")
            )

        def split_at(start: Column) -> Column:
            rest = F.regexp_extract_all(
                F.substr(match, start + 1), F.lit(r"\d.{18}|\D|\d+"), 0
            )
            return F.array_prepend(rest, F.substr(match, F.lit(1), start))

        best = F.array_min(F.transform(F.sequence(F.lit(0), num_groups % 4), sort_key))
        return F.when(
            match.rlike(r"^\d{4}(?:[ -]\d{4}){4,}$"), let(5 * best["skipped"], split_at)
        )

    def valid(self, value: Column) -> Column:
        digits = _extract_digits(value)
        return (F.length(digits) == 16) | (
            value.rlike("^[2-6]") & (self._luhn(digits) == 0)
        )

    def symbols(self, value: Column) -> Column:
        return _decimal_symbols(F.regexp_replace(value, r"^\d|\D|\d$", ""))

    def written(self, value: Column, digits: Column) -> Column:
        padded = F.concat(F.substring(value, 1, 1), _joined(digits), F.lit("0"))
        check_digit = F.pmod(
            self._luhn(_extract_digits(value)) - self._luhn(padded), F.lit(10)
        )
        return _replace_alphanumeric_suffix(
            value, F.concat(_joined(digits), check_digit.cast("string"))
        )


class NorthAmericanPhone(PiiFormat):
    """A ten-digit number, optionally prefixed with 1, whose area code and exchange start with 2-9.

    A +1 prefix is unambiguous, so any digits are accepted after it. Invalid codes stay invalid.
    """

    kind = "phone"
    pattern = (
        r"\+1[ .-]?(?:\(\d{3}\) ?|\d{3}[ .-]?)\d{3}[ .-]?\d{4}"
        r"|(?:1[ .-]?)?(?:\([2-9]\d\d\) ?|[2-9]\d\d[ .-])[2-9]\d\d[ .-]\d{4}"
    )

    @staticmethod
    def _codes(value: Column) -> list[Column]:
        """Extract the area code and the exchange code."""
        return [
            F.substring(_extract_digits(value), start, 3).cast("int")
            for start in (-10, -7)
        ]

    def symbols(self, value: Column) -> Column:
        area, exchange = (
            F.when(code >= 200, symbol(code - 200, 800)).otherwise(symbol(code, 200))
            for code in self._codes(value)
        )
        return F.array(area, symbol(F.substring(value, -4, 4), 10_000), exchange)

    def written(self, value: Column, digits: Column) -> Column:
        area, exchange = (
            F.when(code >= 200, 200).otherwise(0) for code in self._codes(value)
        )
        number = F.format_string(
            "%03d%03d%04d", area + digits[0], exchange + digits[2], digits[1]
        )
        return _replace_alphanumeric_suffix(value, number)


class InternationalPhone(PiiFormat):
    """A plus sign followed by 8 to 15 digits. The first two (country or region) are preserved.

    A match ends at the country's standard length if that falls on a digit group boundary. For
    countries with variable-length numbers, trailing digits are pseudonymized with the number.
    """

    kind = "phone"

    _BY_COUNTRY = "|".join(
        rf"(?:{'|'.join(codes.split())})(?: ?\(\d\))?{_PHONE_DIGIT}{{{length}}}"
        for length, codes in PHONE_LENGTHS.items()
    )
    pattern = rf"\+(?:{_BY_COUNTRY}|[2-9]{_PHONE_DIGIT}{{7,14}})"

    def symbols(self, value: Column) -> Column:
        return _decimal_symbols(F.substring(_extract_digits(value), 3, 13))

    def written(self, value: Column, digits: Column) -> Column:
        return _replace_alphanumeric_suffix(value, _joined(digits))


class SocialSecurityNumber(PiiFormat):
    """A US SSN with area 001 to 899 (except 666) and a non-zero group and serial number."""

    kind = "ssn"
    pattern = r"\d{3}-\d\d-\d{4}"

    def valid(self, value: Column) -> Column:
        return ~value.rlike("^(?:000|666|9)|-00-|-0000")

    def symbols(self, value: Column) -> Column:
        area, group, serial = (
            F.split(value, "-")[part].cast("int") - 1 for part in range(3)
        )
        area = area - (area > 665).cast("int")
        return F.array(symbol(area, 898), symbol(serial, 9999), symbol(group, 99))

    def written(self, value: Column, digits: Column) -> Column:
        area = digits[0] + 1 + (digits[0] >= 665).cast("int")
        return F.format_string("%03d-%02d-%04d", area, digits[2] + 1, digits[1] + 1)


class IpAddress(PiiFormat):
    """An IPv4 address without leading zeros. Each octet keeps its number of digits."""

    kind = "ip"
    pattern = r"\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)"

    @staticmethod
    def _by_length(octet: Column, values: list[int]) -> Column:
        return F.lit(values)[F.length(octet) - 1]

    def valid(self, value: Column) -> Column:
        return F.forall(
            F.split(value, r"\."), lambda o: (o.cast("int") < 256) & ~o.rlike("^0.")
        )

    def symbols(self, value: Column) -> Column:
        def encode_octet(octet: Column) -> Column:
            digit = octet.cast("int") - self._by_length(octet, [0, 10, 100])
            return symbol(digit, self._by_length(octet, [10, 90, 156]))

        return F.transform(F.split(value, r"\."), encode_octet)

    def written(self, value: Column, digits: Column) -> Column:
        def decode_octet(octet: Column, index: Column) -> Column:
            return (digits[index] + self._by_length(octet, [0, 10, 100])).cast("string")

        return F.array_join(F.transform(F.split(value, r"\."), decode_octet), ".")


class CalendarDate(PiiFormat):
    """A valid numeric date from 1900 to 2099, with the year first or last.

    Year-last dates are parsed month-first if they use slashes or day-first is impossible.
    All layouts share one date permutation. It preserves whether the day and the month need two
    digits and whether the day could be a month, so a pseudonym has the same length and field
    order as the original. Leap days map to leap days.
    """

    kind = "date"
    pattern = "|".join(
        rf"(?:19|20)\d\d{sep}[01]?\d{sep}[0-3]?\d|[0-3]?\d{sep}[0-3]?\d{sep}(?:19|20)\d\d"
        for sep in ("-", "/", r"\.")
    )

    # Days of the year are encoded as 100 * month + day. There are 7 * 7 leap years from 1904 on.
    _DAYS = [int(f"{date(1900, 1, 1) + timedelta(days):%m%d}") for days in range(365)]
    _LEAP_DAY = 229

    @staticmethod
    def _fields(value: Column) -> Column:
        return F.split(value, r"\D")

    def _order(self, value: Column) -> Column:
        first, second = (self._fields(value)[index].cast("int") for index in range(2))
        is_month_first = (value.contains("/") & (first <= 12)) | (second > 12)
        return F.when(first > 39, "ymd").when(is_month_first, "mdy").otherwise("dmy")

    def _day(self, value: Column) -> Column:
        def format_ymd(order: Column) -> Column:
            return F.concat_ws(
                "-", *(self._fields(value)[F.instr(order, n) - 1] for n in "ymd")
            )

        return let(self._order(value), format_ymd).try_cast("date")

    @staticmethod
    def _in_year(day: Column) -> Column:
        return 100 * F.month(day) + F.dayofmonth(day)

    def _alike(self, day: Column) -> Column:
        """Return the month-day values that can replace ``day`` without changing its format."""

        def get_shape(month_day: Column) -> Column:
            return F.array(
                month_day >= 1000, month_day % 100 >= 10, month_day % 100 > 12
            )

        days = long_array(self._DAYS)
        return let(
            get_shape(self._in_year(day)),
            lambda shape: F.filter(days, lambda d: get_shape(d) == shape),
        )

    def valid(self, value: Column) -> Column:
        return self._day(value).isNotNull()

    def symbols(self, value: Column) -> Column:
        def encode_date(day: Column, candidates: Column) -> Column:
            index = F.array_position(candidates, self._in_year(day)) - 1
            leap_index = (F.year(day) - 1904) / 4
            regular = F.array(
                symbol(index, F.size(candidates)), symbol(F.year(day) - 1900, 200)
            )
            leap = F.array(symbol(leap_index / 7, 7), symbol(leap_index % 7, 7))
            return F.when(self._in_year(day) == self._LEAP_DAY, leap).otherwise(regular)

        return let(
            self._day(value), lambda d: let(self._alike(d), lambda c: encode_date(d, c))
        )

    def written(self, value: Column, digits: Column) -> Column:
        def decode_date(day: Column) -> Column:
            leap = (1904 + 28 * digits[0] + 4 * digits[1]) * 10_000 + self._LEAP_DAY
            regular = (1900 + digits[1]) * 10_000 + self._alike(day)[digits[0]]
            return F.when(self._in_year(day) == self._LEAP_DAY, leap).otherwise(regular)

        def format_date(yyyymmdd: Column) -> Column:
            def format_field(name: Column, original: Column) -> Column:
                end = F.when(name == "y", 4).when(name == "m", 6).otherwise(8)
                return F.substr(
                    yyyymmdd, end - F.length(original) + 1, F.length(original)
                )

            fields = F.zip_with(
                _split_chars(self._order(value)), self._fields(value), format_field
            )
            return F.call_function(
                "array_join", fields, F.regexp_extract(value, r"\D", 0)
            )

        return let(let(self._day(value), decode_date).cast("string"), format_date)


# If two patterns match at the same position, the earlier format takes precedence.
FORMATS = (
    Email(),
    Iban(),
    Card(),
    NorthAmericanPhone(),
    InternationalPhone(),
    SocialSecurityNumber(),
    IpAddress(),
    CalendarDate(),
)
