"""Column expressions that parse a JSON or XML document into typed records and validate them.

Each document is validated within its own row. Rejecting an entire invalid file therefore needs no
shuffle, and the result cannot depend on which columns a downstream query reads.
"""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from spreadscout.functions.times import from_epoch_micros
from spreadscout.schemas import (
    BOOLEAN,
    DATE,
    DOUBLE,
    INT,
    LONG,
    STRING,
    TIMESTAMP,
    struct,
)

# The column that stores a record's undeclared fields, as a JSON object with string values.
EXTRA_FIELDS_COLUMN = "extra_fields"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_CORRUPT_RECORD_COLUMN = "_corrupt_record"
_ISO_DATE_LENGTH = len("2024-01-31")
_DECIMAL_PATTERN = r"\A\s*[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\s*\z"
# Captures everything up to the next number outside a JSON string, then the number itself.
_JSON_NUMBER_PATTERN = r"""\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)(-?\d[\d.eE+-]*+)"""
# Prefix for numbers that are temporarily quoted. Random, to avoid collisions with document text.
_NUMBER_MARKER = f"n{uuid.uuid4().hex[:11]}"

# Captures the contents of a row's start tag. Comments, CDATA and processing instructions match
# without a capture, so that nothing inside them is mistaken for a row.
_XML_ROW_TAG_PATTERN = (
    r"(?s)<(?:!--.*?-->|!\[CDATA\[.*?]]>|\?.*?\?>"
    r"""|(row(?=[\s/>])(?:[^>"'/]++|"[^"]*+"|'[^']*+')*+))"""
)

_XML_ATTRIBUTE_PATTERN = r"""\s([^\s=]++)\s*+=\s*+("[^"]*+"|'[^']*+')"""


@dataclass(frozen=True)
class Field:
    """A mapping from a dotted `source` path in a record to an output `column`.

    A file is invalid if a record lacks a `required` field, or if a value is present but cannot be
    cast to `data_type`. A `lenient` field that cannot be cast becomes null instead.
    """

    column: str
    source: str
    data_type: DataType
    required: bool = False
    lenient: bool = False


def parse_json_records(body: Column, record: DataType, under: str | None) -> Column:
    """Parse the record array at the root of `body` or at key `under`; null if there is none."""
    document_type = struct(**{under: ArrayType(record)}) if under else ArrayType(record)
    # On its own, from_json ignores text after the first value and accepts an object as an array.
    # Wrapping the body in an envelope makes both cases fail to parse.
    parsed = F.from_json(
        F.concat(F.lit('{"documents": ['), body, F.lit('], "closed": true}')),
        struct(
            documents=ArrayType(document_type),
            closed=BOOLEAN,
            **{_CORRUPT_RECORD_COLUMN: STRING},
        ),
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN},
    )

    # A malformed body could close the envelope's array itself, but then cannot also parse as
    # an object's value.
    is_valid_value = F.json_object_keys(
        F.concat(F.lit('{"a":'), body, F.lit("}"))
    ).isNotNull()

    def unwrap(envelope: Column) -> Column:
        documents = envelope["documents"]
        is_well_formed = (
            envelope[_CORRUPT_RECORD_COLUMN].isNull()
            & envelope["closed"]
            & (F.size(documents) == 1)
        )
        return F.when(
            is_well_formed & is_valid_value,
            documents[0][under] if under else documents[0],
        )

    return _evaluate_once(parsed, unwrap)


def extract_raw_json(body: Column, path: str) -> Column:
    """Extract the JSON at `path` from a well-formed `body`, preserving numbers verbatim."""
    return _unquote_numbers(F.get_json_object(_quote_numbers(body), path))


def parse_json(
    body: Column,
    fields: Sequence[Field],
    extras: bool = False,
    under: str | None = None,
) -> Column:
    """Parse `body` into a struct of typed `records` and the first validation error, `problem`.

    Returns null for a malformed document. With `extras`, each record also includes its undeclared
    top-level fields, except `href` links and the `_str` duplicates of numeric fields.
    """

    def try_parse(native_types: Sequence[DataType]) -> Column:
        records = parse_json_records(
            body, _build_json_record_schema(fields, native_types), under
        )
        return _evaluate_once(
            records,
            lambda raw: _cast_and_validate_records(raw, fields, _get_json_value),
        )

    schema_mismatch = F.struct(
        F.lit(None).alias("records"),
        F.lit("a record is not shaped as declared").alias("problem"),
    )
    # Parsing numbers directly is twice as fast as casting them from strings. Only the few
    # documents with quoted or invalid numbers need the string fallback.
    parsed = F.coalesce(
        try_parse(native_types=(BOOLEAN, DOUBLE, INT, LONG)),
        try_parse(native_types=()),
        F.when(parse_json_records(body, STRING, under).isNotNull(), schema_mismatch),
    )
    return (
        _add_extra_fields(parsed, _extract_json_extras(body, fields, under))
        if extras
        else parsed
    )


def parse_xml(body: Column, fields: Sequence[Field], extras: bool = False) -> Column:
    """Parse the attributes of `row` elements, at any depth, into the same struct as `parse_json`.

    Attribute names are lowercased, and empty attributes are treated as missing.
    """

    def parse_attributes(tag: Column) -> Column:
        names = F.regexp_extract_all(F.lower(tag), F.lit(_XML_ATTRIBUTE_PATTERN), 1)
        values = F.transform(
            F.regexp_extract_all(tag, F.lit(_XML_ATTRIBUTE_PATTERN), 2),
            _decode_attribute,
        )
        return F.struct(names.alias("names"), values.alias("values"))

    def convert_records(raw_records: Column) -> Column:
        parsed = _cast_and_validate_records(raw_records, fields, _get_xml_value)
        extra_fields = F.transform(
            raw_records, lambda record: _extract_xml_extras(record, fields)
        )
        return _add_extra_fields(parsed, extra_fields) if extras else parsed

    tags = F.array_remove(
        F.regexp_extract_all(body, F.lit(_XML_ROW_TAG_PATTERN), 1), ""
    )
    converted = _evaluate_once(F.transform(tags, parse_attributes), convert_records)
    return F.when(_is_single_xml_document(body), converted)


def strict_cast(value: Column, data_type: DataType) -> Column:
    """Cast `value` to `data_type`, returning null if it is invalid.

    This is stricter than Spark's cast, which accepts "NaN", "12d", "y" or a bare year. Timestamps
    with a time zone are converted to UTC, whereas a plain cast would drop the zone.
    """
    if data_type in (DATE, TIMESTAMP):
        has_timezone = F.substr(value, F.lit(_ISO_DATE_LENGTH + 2)).rlike("[-+A-Za-z]")
        utc_timestamp = from_epoch_micros(F.unix_micros(value.try_cast("timestamp")))
        timestamp = F.when(has_timezone, utc_timestamp).otherwise(
            value.try_cast("timestamp_ntz")
        )
        return F.when(F.length(value) >= _ISO_DATE_LENGTH, timestamp).cast(
            data_type.simpleString()
        )
    converted = value.try_cast(data_type.simpleString())
    if data_type == DOUBLE:
        is_number = (F.typeof(value) != "string") | value.cast("string").rlike(
            _DECIMAL_PATTERN
        )
        return F.when(is_number & (F.abs(converted) < float("inf")), converted)
    if data_type == BOOLEAN:
        return F.when(value.cast("string").isin("true", "false"), converted)
    return converted


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)` without Spark re-evaluating the expensive `value` at each reference."""
    return F.transform(F.array(value), func)[0]


def _is_single_xml_document(body: Column) -> Column:
    def is_parsable(text: Column) -> Column:
        root = F.from_xml(
            text,
            struct(**{_CORRUPT_RECORD_COLUMN: STRING}),
            {"columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN},
        )
        return root.isNotNull() & root[_CORRUPT_RECORD_COLUMN].isNull()

    # from_xml stops at the end of the root element. If the text still parses without its last
    # character (ignoring trailing comments), there is extra content after the root.
    def ends_at_root(text: Column) -> Column:
        truncated_before_comments = F.regexp_replace(
            text, r"\S(?:\s*<!--(?:[^-]|-[^-])*+-->)++\z", ""
        )
        without_last_char = F.left(text, F.length(text) - 1)
        truncated = F.when(text.endswith("-->"), truncated_before_comments).otherwise(
            without_last_char
        )
        return is_parsable(text) & ~is_parsable(truncated)

    return _evaluate_once(
        F.trim(body, F.lit("\N{BYTE ORDER MARK} \t\r\n")), ends_at_root
    )


def _build_json_record_schema(
    fields: Sequence[Field], native_types: Sequence[DataType]
) -> StructType:
    """Build the raw record schema. Nested values are always strings, since their ids are quoted."""
    field_types: dict[str, DataType] = {}
    for field in fields:
        outer, _, inner = field.source.partition(".")
        if inner:
            field_types.setdefault(outer, StructType()).add(inner, STRING)
        else:
            field_types[outer] = (
                field.data_type if field.data_type in native_types else STRING
            )
    return struct(**field_types)


def _get_json_value(record: Column, field: Field) -> Column:
    return reduce(lambda parent, name: parent[name], field.source.split("."), record)


def _get_xml_value(record: Column, field: Field) -> Column:
    return _get_attribute(record, F.lit(field.source))


def _get_attribute(record: Column, name: Column) -> Column:
    return F.get(
        record["values"], F.array_position(record["names"], name).cast("int") - 1
    )


def _decode_attribute(quoted: Column) -> Column:
    """Decode a quoted attribute value; null if it is empty. Few values need the XML parser."""
    element = F.concat(F.lit("<a v="), quoted, F.lit("/>"))
    decoded = F.from_xml(
        element, struct(_v=STRING), {"ignoreSurroundingSpaces": "false"}
    )["_v"]
    unquoted = F.substr(quoted, F.lit(2), F.length(quoted) - 2)
    return F.when(quoted.rlike(r"[&\t\r\n]"), decoded).when(
        F.length(quoted) > 2, unquoted
    )


def _quote_numbers(json: Column) -> Column:
    """Convert numbers to prefixed strings so that Spark's JSON functions do not round them."""
    return F.regexp_replace(json, _JSON_NUMBER_PATTERN, f'$1"{_NUMBER_MARKER}$2"')


def _unquote_numbers(text: Column) -> Column:
    """Undo `_quote_numbers` in a JSON string or in a single extracted value."""
    return F.regexp_replace(
        text, rf'"{_NUMBER_MARKER}([^"]*)"|\A{_NUMBER_MARKER}', "$1"
    )


def _get_declared_keys(fields: Sequence[Field]) -> list[str]:
    return sorted(
        {field.source.partition(".")[0] for field in fields if not field.lenient}
    )


def _extract_json_extras(
    body: Column, fields: Sequence[Field], under: str | None
) -> Column:
    def is_extra(name: Column, value: Column) -> Column:
        is_known = name.isin("href", *_get_declared_keys(fields)) | name.contains(
            "_str"
        )
        return ~is_known & value.isNotNull()

    def extract_extras(record: Column) -> Column:
        extra_fields = F.map_filter(record, is_extra)
        return F.transform_values(
            extra_fields, lambda _, value: _unquote_numbers(value)
        )

    quoted = _quote_numbers(body)
    records = F.get_json_object(quoted, f"$.{under}") if under else quoted
    return F.transform(
        F.from_json(records, "array<map<string, string>>"), extract_extras
    )


def _extract_xml_extras(record: Column, fields: Sequence[Field]) -> Column:
    names = F.array_except(record["names"], F.lit(_get_declared_keys(fields)))
    entries = F.transform(
        names, lambda name: F.struct(name, _get_attribute(record, name))
    )
    return F.map_filter(F.map_from_entries(entries), lambda _, value: value.isNotNull())


def _add_extra_fields(parsed: Column, extras: Column) -> Column:
    """Add to each parsed record its corresponding map from the `extras` array, as JSON."""

    def add_to_record(record: Column, extra_fields: Column) -> Column:
        return record.withField(
            EXTRA_FIELDS_COLUMN,
            F.when(F.size(extra_fields) > 0, F.to_json(extra_fields)),
        )

    return _evaluate_once(
        parsed,
        lambda doc: doc.withField(
            "records", F.zip_with(doc["records"], extras, add_to_record)
        ),
    )


def _cast_and_validate_records(
    raw_records: Column,
    fields: Sequence[Field],
    get_value: Callable[[Column, Field], Column],
) -> Column:
    def cast_record(raw: Column) -> Column:
        return F.struct(
            *(
                strict_cast(get_value(raw, field), field.data_type).alias(field.column)
                for field in fields
            )
        )

    def find_error(raw: Column, record: Column) -> Column:
        errors = []
        for field in fields:
            is_null = record[field.column].isNull()
            if field.required:
                errors.append(F.when(is_null, f"no readable {field.source}"))
            elif not field.lenient and field.data_type != STRING:
                cast_failed = is_null & get_value(raw, field).isNotNull()
                errors.append(F.when(cast_failed, f"unreadable {field.source}"))
        return F.coalesce(*errors)

    def validate_records(records: Column) -> Column:
        first_error = F.get(
            F.array_compact(F.zip_with(raw_records, records, find_error)), 0
        )
        result = F.struct(records.alias("records"), first_error.alias("problem"))
        return F.when(records.isNotNull(), result)

    return _evaluate_once(F.transform(raw_records, cast_record), validate_records)
