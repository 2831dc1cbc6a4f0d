"""Format-preserving pseudonymisation of PII, using only Spark SQL expressions.

A value that passes its format's validation is parsed into mixed-radix digits, with radices chosen so that
every digit list encodes a valid value. A keyed Feistel network permutes the digits, and the result is
formatted in the original layout. Equal values therefore get equal pseudonyms regardless of document or
separators, and distinct values of the same format never collide.
"""

import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellwatch.llm.corpus import temp_column_name

FEISTEL_ROUNDS = 10

_BASE_DATE = "1900-01-01"
# Dates are encoded as two digits in this radix, covering the base date to January 2101.
_DATE_RADIX = 271
_DATE_FORMATS = ("yyyy-MM-dd", "dd.MM.yyyy", "MM/dd/yyyy", "dd/MM/yyyy")
# Lists the one- and two-digit country calling codes; all others have three digits.
_CALLING_CODE_PATTERN = (
    "^(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|...)"
)
_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"


@dataclass(frozen=True)
class PiiFormat:
    """A PII type: its regex pattern, its validator, and its conversion to and from digits.

    `read` returns a struct of the `digits`, their `radices` and the preserved part, `kept`, which is used
    as the cipher tweak. `write` takes the original value and the permuted digits.
    """

    name: str
    pattern: str
    is_valid: Callable[[Column], Column]
    read: Callable[[Column], Column]
    write: Callable[[Column, Column], Column]


def feistel_permute(
    digits: Column, radices: Column, key: Column, inverse: bool = False
) -> Column:
    """Apply a keyed permutation to mixed-radix digits, or invert it if `inverse` is set.

    The Feistel halves are the even and odd positions. Each round shifts one half by offsets derived from
    the SHA-256 of the key, the round number and the other half.
    """

    def apply_round(state: Column, round_number: Column) -> Column:
        def is_active(position: Column) -> Column:
            return (position + round_number) % 2 == 0

        def shift_active_half(digest: Column) -> Column:
            def shift_digit(digit: Column, position: Column) -> Column:
                shift = F.pmod(F.xxhash64(digest, position), radices[position]).cast(
                    "int"
                )
                shifted = F.pmod(
                    digit - shift if inverse else digit + shift, radices[position]
                )
                return F.when(is_active(position), shifted).otherwise(digit)

            return F.transform(state, shift_digit)

        other_half = F.filter(state, lambda _, position: ~is_active(position)).cast(
            "array<string>"
        )
        return _bind_once(
            F.sha2(F.concat_ws("|", key, round_number, F.size(state), other_half), 256),
            shift_active_half,
        )

    rounds = F.sequence(F.lit(1), F.lit(FEISTEL_ROUNDS))
    return F.aggregate(F.reverse(rounds) if inverse else rounds, digits, apply_round)


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once however often `func` references it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def _mixed_radix_struct(
    digits: Column, radices: Column | None = None, kept: Column | None = None
) -> Column:
    radices = F.array_repeat(F.lit(10), F.size(digits)) if radices is None else radices
    kept = F.lit("") if kept is None else kept
    digits = digits.cast("array<int>")
    radices = radices.cast("array<int>")
    return F.struct(
        digits.alias("digits"), radices.alias("radices"), kept.alias("kept")
    )


def _strip_non_digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _extract_digits(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit(r"\d"), 0).cast("array<int>")


def _replace_last_digits(value: Column, digits: Column) -> Column:
    """Replace the trailing digits of `value` with `digits`, leaving all other characters in place."""
    reversed_segments = F.zip_with(
        F.split(F.reverse(value), r"(?<=\d)"),
        F.reverse(digits).cast("array<string>"),
        lambda segment, digit: F.coalesce(
            F.regexp_replace(segment, F.lit(r"\d"), digit), segment
        ),
    )
    return F.reverse(F.array_join(reversed_segments, ""))


def _luhn_remainder(digits: Column) -> Column:
    def luhn_term(digit: Column, position: Column) -> Column:
        return (
            F.when(position % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    return (
        F.aggregate(
            F.transform(F.reverse(digits), luhn_term), F.lit(0), lambda acc, x: acc + x
        )
        % 10
    )


def _parse_card(value: Column) -> Column:
    return _mixed_radix_struct(
        F.slice(_extract_digits(value), 2, F.length(_strip_non_digits(value)) - 2),
        kept=F.left(value, F.lit(1)),
    )


def _format_card(value: Column, digits: Column) -> Column:
    with_placeholder = F.concat(
        F.slice(_extract_digits(value), 1, 1), digits, F.lit([0])
    )
    return _replace_last_digits(
        value, F.array_append(digits, F.pmod(-_luhn_remainder(with_placeholder), 10))
    )


# Preserves the leading digit, which identifies the card network, and recomputes the Luhn check digit.
CARD = PiiFormat(
    "card",
    r"(?<!\d\.)[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})(?!\w)",
    lambda value: _luhn_remainder(_extract_digits(value)) == 0,
    _parse_card,
    _format_card,
)


def _iban_remainder(value: Column) -> Column:
    rotated = F.regexp_replace(F.replace(value, F.lit(" ")), "^(....)(.*)$", "$2$1")
    numbers = F.transform(
        F.split(rotated, ""), lambda char: F.conv(char, 36, 10).cast("int")
    )
    return F.aggregate(
        numbers,
        F.lit(0),
        lambda acc, n: (acc * F.when(n < 10, 10).otherwise(100) + n) % 97,
    )


def _format_iban(value: Column, digits: Column) -> Column:
    def set_check_digits(iban: Column) -> Column:
        return F.overlay(iban, F.format_string("%02d", 98 - _iban_remainder(iban)), 3)

    return _bind_once(
        _replace_last_digits(value, F.concat(F.lit([0, 0]), digits)), set_check_digits
    )


# Preserves the country code and other letters, and recomputes the check digits.
IBAN = PiiFormat(
    "iban",
    r"[A-Z]{2}(?!00|01|99)\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?(?!\w)",
    lambda value: (_iban_remainder(value) == 1)
    & (F.length(_strip_non_digits(value)) >= 8),
    lambda value: _mixed_radix_struct(
        _extract_digits(F.substr(value, F.lit(5))),
        kept=F.regexp_replace(value, "[^A-Z]", ""),
    ),
    _format_iban,
)


def _is_dialable(value: Column) -> Column:
    """Check that neither the area code nor the exchange of a North American number starts with 0 or 1."""
    return _strip_non_digits(value).rlike(r"[2-9]\d\d[2-9]\d{6}$")


def _phone_radices(value: Column) -> Column:
    """Return radices that keep the first area code and exchange digits in their original range, 2-9 or 0-1."""

    def get_radix(digit: Column, position: Column) -> Column:
        return F.when(~position.isin(0, 3), 10).when(digit >= 2, 8).otherwise(2)

    return F.transform(F.slice(_extract_digits(value), -10, 10), get_radix)


def _phone_digit_minimums(value: Column) -> Column:
    return F.transform(
        _phone_radices(value), lambda radix: F.when(radix == 8, 2).otherwise(0)
    )


def _parse_phone(value: Column) -> Column:
    minimums = _phone_digit_minimums(value)
    radices = _phone_radices(value)
    digits = F.zip_with(
        F.slice(_extract_digits(value), -10, 10),
        minimums,
        lambda digit, minimum: digit - minimum,
    )
    tweak = F.when(_is_dialable(value), "").otherwise(
        F.array_join(radices.cast("array<string>"), ",")
    )
    return _mixed_radix_struct(digits, radices, tweak)


def _format_phone(value: Column, digits: Column) -> Column:
    phone_digits = F.zip_with(
        digits, _phone_digit_minimums(value), lambda digit, minimum: digit + minimum
    )
    return _replace_last_digits(value, phone_digits)


# A +1 prefix marks a phone number even if it is not dialable. Such numbers map to other non-dialable ones.
NORTH_AMERICAN_PHONE = PiiFormat(
    "north_american_phone",
    r"(?:\+1\d{10}|(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4})(?!\w)",
    lambda value: value.startswith("+1") | _is_dialable(value),
    _parse_phone,
    _format_phone,
)


def _parse_international_phone(value: Column) -> Column:
    national_number = F.regexp_replace(
        _strip_non_digits(value), _CALLING_CODE_PATTERN, ""
    )
    return _mixed_radix_struct(
        _extract_digits(national_number),
        kept=F.regexp_extract(_strip_non_digits(value), _CALLING_CODE_PATTERN, 0),
    )


# Other phone numbers must start with a country calling code, which is preserved.
INTERNATIONAL_PHONE = PiiFormat(
    "international_phone",
    r"\+[2-9](?:\)?[ .-]?\(?\d){1,14}(?!\w)",
    lambda value: F.length(_strip_non_digits(value)) >= 8,
    _parse_international_phone,
    _replace_last_digits,
)


def _parse_social_security(value: Column) -> Column:
    area, group, serial = (
        F.split_part(value, F.lit("-"), F.lit(part)).cast("int") for part in (1, 2, 3)
    )
    digits = F.array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)
    return _mixed_radix_struct(digits, F.lit([898, 99, 9999]))


def _format_social_security(_: Column, digits: Column) -> Column:
    area = digits[0] + 1
    return F.format_string(
        "%03d-%02d-%04d", area + (area >= 666).cast("int"), digits[1] + 1, digits[2] + 1
    )


SOCIAL_SECURITY = PiiFormat(
    "social_security",
    r"(?<!\d-)\d{3}-\d\d-\d{4}(?!\w|-\d)",
    lambda value: ~value.rlike("^(?:000|666|9)|-00-|-0000"),
    _parse_social_security,
    _format_social_security,
)


def _octet_minimum(octet: Column) -> Column:
    return F.element_at(F.lit([0, 10, 100]), F.length(octet))


def _parse_ip_address(value: Column) -> Column:
    octets = F.split(value, r"\.")
    return _mixed_radix_struct(
        F.transform(octets, lambda octet: octet.cast("int") - _octet_minimum(octet)),
        F.transform(
            octets, lambda octet: F.element_at(F.lit([10, 90, 156]), F.length(octet))
        ),
        F.regexp_replace(value, r"\d", "0"),
    )


def _format_ip_address(value: Column, digits: Column) -> Column:
    octets = F.zip_with(
        F.split(value, r"\."),
        digits,
        lambda octet, digit: digit + _octet_minimum(octet),
    )
    return F.array_join(octets.cast("array<string>"), ".")


# Preserves the number of digits in each octet.
IP_ADDRESS = PiiFormat(
    "ip_address",
    r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\w|\.\d)",
    lambda value: value.rlike(rf"^{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}$"),
    _parse_ip_address,
    _format_ip_address,
)


def _parse_date_candidates(value: Column) -> list[Column]:
    """Parse the value in each date format, giving null on failure. Only `try_cast` never raises under any config."""
    candidates = []
    for fmt in _DATE_FORMATS:
        fields = [
            F.substring(value, fmt.index(field) + 1, len(field))
            for field in ("yyyy", "MM", "dd")
        ]
        matches_format = F.regexp_replace(value, r"\d", "0") == F.translate(
            F.lit(fmt), "yMd", "000"
        )
        candidates.append(
            F.when(matches_format, F.concat_ws("-", *fields).try_cast("date"))
        )
    return candidates


def _days_since_base_date(value: Column) -> Column:
    return F.datediff(F.coalesce(*_parse_date_candidates(value)), F.lit(_BASE_DATE))


def _parse_date(value: Column) -> Column:
    digits = _bind_once(
        _days_since_base_date(value),
        lambda days: F.array(F.floor(days / _DATE_RADIX), days % _DATE_RADIX),
    )
    return _mixed_radix_struct(digits, F.lit([_DATE_RADIX] * 2))


def _format_date(value: Column, digits: Column) -> Column:
    new_date = F.date_add(F.lit(_BASE_DATE), digits[0] * _DATE_RADIX + digits[1])
    candidates = zip(_parse_date_candidates(value), _DATE_FORMATS)
    return F.coalesce(
        *[
            F.when(parsed.isNotNull(), F.date_format(new_date, fmt))
            for parsed, fmt in candidates
        ]
    )


# Slash-separated dates are parsed month-first, falling back to day-first if that is invalid.
DATE = PiiFormat(
    "date",
    r"(?<!\d[./-])(?:\d{4}-\d\d-\d\d|\d\d[./]\d\d[./]\d{4})(?![\w&&[^T]]|\.\d)",
    lambda value: _days_since_base_date(value).between(0, _DATE_RADIX**2 - 1),
    _parse_date,
    _format_date,
)


def _parse_email(value: Column) -> Column:
    lowercased = F.translate(value, string.ascii_uppercase, string.ascii_lowercase)
    chars = F.regexp_extract_all(lowercased, F.lit(r"[a-z\d](?=.*\.)"), 0)
    return _mixed_radix_struct(
        F.transform(chars, lambda char: F.ascii(char) - _char_class_base(char)),
        F.transform(chars, lambda char: F.when(char <= "9", 10).otherwise(26)),
        F.regexp_replace(lowercased, r"[a-z\d](?=.*\.)", "0"),
    )


def _char_class_base(char: Column) -> Column:
    return F.when(char <= "9", ord("0")).when(char <= "Z", ord("A")).otherwise(ord("a"))


def _format_email(value: Column, digits: Column) -> Column:
    def replace_last_char(segment: Column, digit: Column) -> Column:
        char = F.char(_char_class_base(F.right(segment, F.lit(1))) + digit)
        return F.coalesce(F.overlay(segment, char, F.length(segment)), segment)

    return F.array_join(
        F.zip_with(F.split(value, r"(?<=[A-Za-z\d])"), digits, replace_last_char), ""
    )


# Preserves the top-level domain and each character's class (lowercase, uppercase or digit).
EMAIL = PiiFormat(
    "email",
    r"\w[\w.%+-]{0,63}+@(?:[A-Za-z\d-]{1,63}+\.){1,8}[A-Za-z]{2,24}(?!\w)",
    lambda value: F.length(value) <= 254,
    _parse_email,
    _format_email,
)

PII_FORMATS = (
    EMAIL,
    IBAN,
    NORTH_AMERICAN_PHONE,
    INTERNATIONAL_PHONE,
    CARD,
    SOCIAL_SECURITY,
    IP_ADDRESS,
    DATE,
)

# Matches where any format can start. Checking this first avoids trying every pattern at every character.
_VALUE_START_PATTERN = r"(?<!\w)(?=[\d(+]|[A-Z]{2}\d|[\w.%+-]{1,64}+@)"


def pseudonymise(
    documents: DataFrame,
    key: str,
    formats: Sequence[PiiFormat] = PII_FORMATS,
    inverse: bool = False,
) -> DataFrame:
    """Replace valid matches of `formats` in `text` with pseudonyms, and count them in `n_replaced`.

    With the same key, `inverse` restores the original values. The key is a literal in the query plan, so
    it is visible to anyone with access to plans or event logs.

    Each text is scanned in full and keeps its length. Matches that fail validation are left unchanged, as
    are null and empty texts, which get a count of 0. All rows and other columns pass through unchanged,
    except that an existing `n_replaced` column is overwritten.
    """
    if not key or not formats:
        raise ValueError("a key and at least one format are needed")
    pii_pattern = (
        f"{_VALUE_START_PATTERN}(?:{'|'.join(fmt.pattern for fmt in formats)})"
    )
    text = F.col("text")
    matches_col = temp_column_name()
    result_col = temp_column_name()

    def replace_matches(pseudonyms: Column) -> Column:
        replacements = F.zip_with(
            pseudonyms, matches_col, lambda new, old: F.coalesce(new, old)
        )
        segments = F.zip_with(
            F.split(text, pii_pattern),
            replacements,
            lambda prefix, new: F.concat_ws("", prefix, new),
        )
        count = F.coalesce(F.array_size(F.array_compact(pseudonyms)), F.lit(0))
        new_text = F.when(count > 0, F.array_join(segments, "")).otherwise(text)
        return F.struct(new_text.alias("text"), count.alias("count"))

    pseudonyms = F.transform(
        matches_col, lambda value: _pseudonymise_value(value, key, formats, inverse)
    )
    matches = F.when(
        text.rlike(r"[\d@]"), F.regexp_extract_all(text, F.lit(pii_pattern), 0)
    )
    return (
        documents.withColumn(matches_col, matches)
        .withColumn(result_col, _bind_once(pseudonyms, replace_matches))
        .withColumns(
            {
                "text": F.col(result_col)["text"],
                "n_replaced": F.col(result_col)["count"],
            }
        )
        .drop(matches_col, result_col)
    )


def _pseudonymise_value(
    value: Column, key: str, formats: Sequence[PiiFormat], inverse: bool
) -> Column:
    """Return the pseudonym for a value, or null if it is not valid in any of the formats."""

    def case_when(cases: list[tuple[Column, Column]]) -> Column:
        return reduce(lambda acc, case: acc.when(*case), cases[1:], F.when(*cases[0]))

    def pseudonymise_as(format_name: Column) -> Column:
        def permute_digits(parsed: Column) -> Column:
            tweaked_key = F.sha2(
                F.concat_ws("|", F.lit(key), format_name, parsed["kept"]), 256
            )
            return _bind_once(
                tweaked_key,
                lambda subkey: feistel_permute(
                    parsed["digits"], parsed["radices"], subkey, inverse
                ),
            )

        def format_digits(digits: Column) -> Column:
            return case_when(
                [(format_name == fmt.name, fmt.write(value, digits)) for fmt in formats]
            )

        parsed = case_when(
            [(format_name == fmt.name, fmt.read(value)) for fmt in formats]
        )
        return _bind_once(_bind_once(parsed, permute_digits), format_digits)

    format_cases = [
        (value.rlike(rf"^(?:{fmt.pattern})\z"), F.when(fmt.is_valid(value), fmt.name))
        for fmt in formats
    ]
    return _bind_once(case_when(format_cases), pseudonymise_as)
