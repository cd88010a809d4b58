"""PII pseudonymization using format-preserving encryption with a keyed Feistel network.

Candidates are matched by regex and then validated against check digits, issuer ranges or the
calendar. A valid value is parsed into a sequence of mixed-radix digits. The network applies a keyed
permutation over all such sequences, and the result is written back in the original format with
recomputed check digits. A pseudonym is therefore also valid and has the same length. Equal values
get the same pseudonym in every document, distinct values never collide, and the key reverses the
mapping.

No lookup table or shuffle is needed. As with any random permutation, a value maps to itself with
probability 1/N, where N is the number of values in its format. Names and postal addresses have no
fixed format and are not detected.
"""

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spreadscout.llm.expressions import digest, let, unpack_struct

_FEISTEL_ROUNDS = 10
# Dates are permuted within these two centuries, which have 17 * 4297 days.
_FIRST_DAY = date(1900, 1, 1)
_LAST_DAY = date(2099, 12, 31)
_DAY_RADICES = (17, 4297)
# Regex for each date format. Slash-separated dates are parsed month first.
_DATE_FORMATS = {
    "yyyy-MM-dd": r"\d{4}-\d\d-\d\d",
    "dd.MM.yyyy": r"\d\d\.\d\d\.\d{4}",
    "MM/dd/yyyy": r"\d\d/\d\d/\d{4}",
}
# Lookarounds that prevent matching the suffix or prefix of a longer number.
_NUMBER_START = r"(?<!\d[./-])"
_NUMBER_END = r"(?!\w|[./-]\d)"


@dataclass(frozen=True)
class PiiKind:
    """Detection and encoding rules for one kind of PII.

    `pattern` matches candidates and `is_valid` validates them. `read` parses a candidate into an
    array of `_digit_struct` values, and `write(candidate, values)` substitutes new digit values.
    `context` extracts an unchanged part of the candidate to include in the cipher's tweak, which
    selects the permutation together with the key.
    """

    name: str
    pattern: str
    read: Callable[[Column], Column]
    write: Callable[[Column, Column], Column]
    is_valid: Callable[[Column], Column] = lambda candidate: F.lit(True)
    context: Callable[[Column], Column] = lambda candidate: F.lit("")


def pseudonymize(docs: DataFrame, key: str | bytes, restore: bool = False) -> DataFrame:
    """Replace PII in `text` with pseudonyms, and add or overwrite the `findings` column.

    Each finding holds the `kind` of a replaced value and its `start` and `end` in code points. All
    other text is unchanged, including invalid candidates. A null text stays null and has no
    findings. Rows are processed independently and without truncation, so duplicates are allowed and
    empty input gives empty output. Other columns pass through. Set `restore` to convert pseudonyms
    back to the original values.

    The key is part of the query plan, so event logs have to be kept as secret as the key.
    """
    if not key:
        raise ValueError("The key must not be empty")
    key = key.encode() if isinstance(key, str) else key
    # The lookahead rejects plain words early, without trying every PII pattern on them.
    alternatives = "|".join(f"(?:{kind.pattern})" for kind in PII_KINDS)
    pattern = rf"(?<![\w+])(?![A-Za-z]++(?: [^ =:]|\n|, ))(?:{alternatives})"
    text = F.col("doc.text")
    matches = F.col("found")
    gaps = F.col("between")
    candidates = F.coalesce(F.regexp_extract_all(text, F.lit(pattern), 0), F.array())
    has_matches = F.size(matches) > 0
    segments = F.zip_with(
        gaps, matches["text"], lambda gap, value: F.concat_ws("", gap, value)
    )
    replacements = F.transform(
        candidates, lambda candidate: _replace(candidate, key, restore)
    )
    # Use explode because, unlike a projection, a generator is never inlined and re-evaluated per use.
    scanned = (
        docs.select(F.struct("*").alias("doc"))
        .withColumn("found", F.explode(F.array(replacements)))
        .withColumn(
            "between", F.explode(F.array(F.when(has_matches, F.split(text, pattern))))
        )
    )
    rewritten = F.when(has_matches, F.array_join(segments, "")).otherwise(text)
    return unpack_struct(
        scanned, "doc", text=rewritten, findings=_build_findings(gaps, matches)
    )


def permute(digits: Column, tweak: Column, key: bytes, inverse: bool = False) -> Column:
    """Apply the Feistel permutation for `key` and `tweak` to `digits` and return the new values.

    Each digit has a `value` in [`low`, `low` + `radix`). The two Feistel halves are the digits at
    even and at odd indices. Each round adds a keyed hash of one half to the other.
    """

    def apply_round(values: Column, number: Column) -> Column:
        def is_active_half(index: Column) -> Column:
            return (index + number) % 2 == 0

        def shift_digits(seed: Column) -> Column:
            def shift_digit(value: Column, index: Column) -> Column:
                low = digits[index]["low"]
                radix = digits[index]["radix"]
                hashed = F.sha2(F.concat_ws(":", seed, index), 256)
                offset = F.conv(F.substring(hashed, 1, 15), 16, 10).cast("long")
                shifted = low + F.pmod(
                    value - low + (-offset if inverse else offset), radix
                )
                return F.when(is_active_half(index), shifted).otherwise(value)

            return F.transform(values, shift_digit)

        other_half = F.filter(values, lambda _, index: ~is_active_half(index)).cast(
            "array<string>"
        )
        message = F.concat_ws(":", tweak, F.size(values), number, other_half)
        return let(hmac_sha256(key, message), shift_digits)

    rounds = list(range(_FEISTEL_ROUNDS))
    return F.aggregate(
        F.lit(rounds[::-1] if inverse else rounds), digits["value"], apply_round
    )


def hmac_sha256(key: bytes, message: Column) -> Column:
    """Return the hex-encoded HMAC-SHA256 (RFC 2104) of a string column."""
    padded_key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(
        64, b"\0"
    )
    inner_key, outer_key = (
        F.lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    return F.sha2(
        F.concat(outer_key, digest(F.concat(inner_key, message.cast("binary")))), 256
    )


def _replace(candidate: Column, key: bytes, inverse: bool) -> Column:
    """Return a struct of the candidate's `kind` (null if invalid) and its replacement `text`."""

    def try_replace(kind: PiiKind) -> Column:
        tweak = F.concat_ws(":", F.lit(kind.name), kind.context(candidate))
        values = let(
            kind.read(candidate), lambda digits: permute(digits, tweak, key, inverse)
        )
        text = let(values, lambda permuted: kind.write(candidate, permuted))
        replacement = F.struct(F.lit(kind.name).alias("kind"), text.alias("text"))
        return F.when(
            candidate.rlike(f"^(?:{kind.pattern})$") & kind.is_valid(candidate),
            replacement,
        )

    unchanged = F.struct(
        F.lit(None).cast("string").alias("kind"), candidate.alias("text")
    )
    return F.coalesce(*map(try_replace, PII_KINDS), unchanged)


def _build_findings(gaps: Column, matches: Column) -> Column:
    def append_finding(acc: Column, pair: Column) -> Column:
        start = acc["end"] + pair["gap"]
        end = start + F.length(pair["found"]["text"])
        kind = pair["found"]["kind"]
        finding = F.struct(kind.alias("kind"), start.alias("start"), end.alias("end"))
        return F.struct(
            end.alias("end"), F.array_append(acc["all"], finding).alias("all")
        )

    pairs = F.transform(
        matches,
        lambda value, index: F.struct(
            F.length(gaps[index]).alias("gap"), value.alias("found")
        ),
    )
    empty = F.array().cast("array<struct<kind: string, start: int, end: int>>")
    findings = F.aggregate(
        pairs, F.struct(F.lit(0).alias("end"), empty.alias("all")), append_finding
    )["all"]
    return F.filter(findings, lambda finding: finding["kind"].isNotNull())


def _digit_struct(value: Column, low: Column | int, radix: Column | int) -> Column:
    fields = {"value": value, "low": low, "radix": radix}
    return F.struct(
        *(F.lit(field).cast("long").alias(name) for name, field in fields.items())
    )


def _extract_numbers(text: Column, pattern: str = r"\d+") -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0).cast("array<long>")


def _replace_matches(text: Column, pattern: str, values: Column) -> Column:
    """Replace successive matches of `pattern` in `text` with the elements of `values`."""
    segments = F.zip_with(
        F.split(text, pattern), values, lambda gap, value: F.concat_ws("", gap, value)
    )
    return F.array_join(segments, "")


def _characterwise_kind(
    name: str,
    pattern: str,
    parts_pattern: str,
    is_valid: Callable[[Column], Column] = lambda candidate: F.lit(True),
    finalize: Callable[[Column], Column] = lambda pseudonym: pseudonym,
    context: Callable[[Column], Column] = lambda candidate: F.lit(""),
) -> PiiKind:
    """Build a PII kind that permutes each digit and letter, preserving character class and case.

    The three capture groups of `parts_pattern` split a value into a prefix, body and suffix. Only
    the body is permuted. `finalize` then recomputes any check digits.
    """
    alnum_pattern = "[0-9A-Za-z]"

    def extract_group(candidate: Column, group: int) -> Column:
        return F.regexp_extract(candidate, f"^{parts_pattern}$", group)

    def extract_body_chars(candidate: Column) -> Column:
        return F.regexp_extract_all(
            extract_group(candidate, 2), F.lit(alnum_pattern), 0
        )

    def read(candidate: Column) -> Column:
        def to_digit(char: Column) -> Column:
            code = F.ascii(F.lower(char))
            letter_struct = _digit_struct(code, ord("a"), 26)
            return F.when(char <= "9", _digit_struct(code, ord("0"), 10)).otherwise(
                letter_struct
            )

        return F.transform(extract_body_chars(candidate), to_digit)

    def write(candidate: Column, values: Column) -> Column:
        def restore_case(original: Column, code: Column) -> Column:
            return F.char(F.when(original.between("A", "Z"), code - 32).otherwise(code))

        body = _replace_matches(
            extract_group(candidate, 2),
            alnum_pattern,
            F.zip_with(extract_body_chars(candidate), values, restore_case),
        )
        return let(
            F.concat(extract_group(candidate, 1), body, extract_group(candidate, 3)),
            finalize,
        )

    return PiiKind(name, pattern, read, write, is_valid, context)


def _luhn_remainder(number: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    terms = F.transform(F.reverse(_extract_numbers(number, r"\d")), weight_digit)
    return (
        F.aggregate(terms, F.lit(0).cast("long"), lambda total, term: total + term) % 10
    )


def _with_luhn_digit(number: Column) -> Column:
    body = F.left(number, F.length(number) - 1)
    return F.concat(
        body, ((10 - _luhn_remainder(F.concat(body, F.lit("0")))) % 10).cast("string")
    )


def _iban_remainder(iban: Column) -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        shifted = remainder * F.when(char <= "9", 10).otherwise(100)
        return (shifted + F.conv(char, 36, 10).cast("int")) % 97

    rotated = F.concat(F.substr(iban, F.lit(5)), F.left(iban, F.lit(4)))
    return F.aggregate(
        F.regexp_extract_all(rotated, F.lit("[0-9A-Z]"), 0), F.lit(0), update_remainder
    )


def _with_iban_check_digits(iban: Column) -> Column:
    check_digits = 98 - _iban_remainder(F.overlay(iban, F.lit("00"), 3))
    return F.overlay(iban, F.format_string("%02d", check_digits), 3)


def _north_american_phone_kind() -> PiiKind:
    """Build the North American phone kind, which maps the ten digits identically in every format.

    An assigned area code or exchange starts with 2 to 9, and so does its pseudonym. A leading 0 or
    1 is accepted only when a country code or parentheses clearly mark the value as a phone number.
    """
    last_ten_digits = r"\d(?!(?:\D*\d){10})"

    def read(candidate: Column) -> Column:
        def to_digit(digit: Column, index: Column) -> Column:
            leading = F.when(digit < 2, _digit_struct(digit, 0, 2)).otherwise(
                _digit_struct(digit, 2, 8)
            )
            return F.when(index.isin(0, 3), leading).otherwise(
                _digit_struct(digit, 0, 10)
            )

        return F.transform(_extract_numbers(candidate, last_ten_digits), to_digit)

    formats = (
        r"(?:\+?1[ .-]?)?\(\d{3}\) ?\d{3}[ .-]",
        r"\+1[ .-]?\d{3}[ .-]?\d{3}[ .-]?",
        r"(?:1[ .-])?[2-9]\d\d[ .-][2-9]\d\d[ .-]",
    )
    pattern = rf"{_NUMBER_START}(?:{'|'.join(formats)})\d{{4}}{_NUMBER_END}"
    return PiiKind(
        "phone",
        pattern,
        read,
        lambda candidate, values: _replace_matches(candidate, last_ten_digits, values),
    )


def _social_security_number_kind() -> PiiKind:
    """Build the SSN kind. No part may be all zeros, and the area must be below 900 and not 666."""

    def is_valid(candidate: Column) -> Column:
        return ~candidate.rlike(r"^(?:000|666|9)|-00-|-0000")

    def read(candidate: Column) -> Column:
        area, group, serial = (_extract_numbers(candidate)[index] for index in range(3))
        area = area - (area > 666).cast("int")
        return F.array(
            _digit_struct(area, 1, 898),
            _digit_struct(group, 1, 99),
            _digit_struct(serial, 1, 9999),
        )

    def write(candidate: Column, values: Column) -> Column:
        area = values[0] + (values[0] >= 666).cast("int")
        return F.format_string("%03d-%02d-%04d", area, values[1], values[2])

    return PiiKind(
        "ssn",
        rf"{_NUMBER_START}\d{{3}}-\d\d-\d{{4}}{_NUMBER_END}",
        read,
        write,
        is_valid,
    )


def _ip_address_kind() -> PiiKind:
    """Build the IPv4 address kind. Each octet is at most 255 and keeps its number of digits."""

    def to_digit(octet: Column) -> Column:
        below_100 = F.when(octet < 10, _digit_struct(octet, 0, 10)).when(
            octet < 100, _digit_struct(octet, 10, 90)
        )
        return below_100.otherwise(_digit_struct(octet, 100, 156))

    octet_pattern = r"(?:0|[1-9]\d{0,2})"
    return PiiKind(
        "ip",
        rf"{_NUMBER_START}{octet_pattern}(?:\.{octet_pattern}){{3}}(?!\w|\.\d)",
        lambda candidate: F.transform(_extract_numbers(candidate), to_digit),
        lambda candidate, values: F.array_join(values.cast("array<string>"), "."),
        lambda candidate: F.array_max(_extract_numbers(candidate)) <= 255,
    )


def _calendar_date_kind() -> PiiKind:
    """Build the date kind. It permutes day offsets, so a date maps identically in every format."""
    high_radix, low_radix = _DAY_RADICES

    def dispatch_on_format(
        candidate: Column, build_expr: Callable[[str], Column]
    ) -> Column:
        return F.coalesce(
            *(
                F.when(candidate.rlike(pattern), build_expr(fmt))
                for fmt, pattern in _DATE_FORMATS.items()
            )
        )

    def parse_date(candidate: Column) -> Column:
        def to_iso_string(fmt: str) -> Column:
            units = ("yyyy", "MM", "dd")
            fields = (
                F.substring(candidate, fmt.index(unit) + 1, len(unit)) for unit in units
            )
            return F.concat_ws("-", *fields)

        return dispatch_on_format(candidate, to_iso_string).try_cast("date")

    def is_valid(candidate: Column) -> Column:
        return parse_date(candidate).between(_FIRST_DAY, _LAST_DAY)

    def read(candidate: Column) -> Column:
        day_offset = F.datediff(parse_date(candidate), F.lit(_FIRST_DAY))
        return F.array(
            _digit_struct(F.floor(day_offset / low_radix), 0, high_radix),
            _digit_struct(day_offset % low_radix, 0, low_radix),
        )

    def write(candidate: Column, values: Column) -> Column:
        permuted = F.date_add(
            F.lit(_FIRST_DAY), (values[0] * low_radix + values[1]).cast("int")
        )
        return dispatch_on_format(candidate, lambda fmt: F.date_format(permuted, fmt))

    pattern = rf"{_NUMBER_START}(?:{'|'.join(_DATE_FORMATS.values())})(?:(?=T\d)|{_NUMBER_END})"
    return PiiKind("date", pattern, read, write, is_valid)


# If two kinds match at the same position, the one listed first takes precedence.
PII_KINDS: Sequence[PiiKind] = (
    _characterwise_kind(
        "email",
        r"[A-Za-z0-9][\w.%+-]{0,63}+@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,}",
        "()([^@]*)(.*)",
        context=lambda candidate: F.lower(F.substring_index(candidate, "@", -1)),
    ),
    _characterwise_kind(
        "credential",
        r"""(?i:password|passwd|secret|token|api_?key)"? ?(?:= ?["']?|: ?["'])[\w+/-]{8,}""",
        "([^=:]*)(.*)()",
    ),
    _characterwise_kind("credential", r"A[KS]IA[0-9A-Z]{16}(?!\w)", "(.{4})(.*)()"),
    _characterwise_kind(
        "iban",
        r"[A-Z]{2}\d\d(?:[0-9A-Z]{11,30}|(?: [0-9A-Z]{4}){2,7}(?: \d{1,3})?)(?!\w)",
        "(.{4})(.*)()",
        lambda candidate: _with_iban_check_digits(candidate) == candidate,
        _with_iban_check_digits,
    ),
    _characterwise_kind(
        "card",
        rf"{_NUMBER_START}\d{{4}}(?:\d{{9,15}}|(?:[ -]\d{{4}}){{3}}|[ -]\d{{6}}[ -]\d{{4,5}})"
        + _NUMBER_END,
        "(.)(.*)(.)",
        lambda candidate: _luhn_remainder(candidate) == 0,
        _with_luhn_digit,
    ),
    _north_american_phone_kind(),
    _characterwise_kind(
        "phone",
        rf"\+[2-9](?:[ .-]?\(?\d\)?){{7,14}}(?<=\d){_NUMBER_END}",
        r"(\+\d\d?)(.*)()",
    ),
    _social_security_number_kind(),
    _ip_address_kind(),
    _calendar_date_kind(),
)
