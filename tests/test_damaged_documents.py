"""Fuzz tests: parsing randomly corrupted synthetic documents must match Python's stdlib parsers."""

import csv
import io
import json
import random
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import functions as F

from spreadscout import schemas
from spreadscout.sources import layouts, lists
from spreadscout.sources.documents import Field, parse_json, parse_xml
from tests.samples import NOW
from tests.support import collect_rows

FIELDS = [Field("name", "name", schemas.STRING, required=True)]


def generate_corrupted_copies(text, alphabet, count=3000):
    """Return every prefix of `text`, plus copies with up to two random single-character edits."""
    rng = random.Random(9)
    variants = {text[:length] for length in range(len(text) + 1)}
    for _ in range(count):
        variant = text
        for _ in range(rng.randint(1, 2)):
            position = rng.randint(0, len(variant))
            inserted = rng.choice(["", *alphabet])
            variant = (
                variant[:position] + inserted + variant[position + rng.randint(0, 1) :]
            )
        variants.add(variant)
    return sorted(variants)


def parse_names_by_body(spark, bodies, parsed_col):
    documents_df = spark.createDataFrame(pa.table({"body": bodies}))
    return dict(
        collect_rows(documents_df.select("body", parsed_col["records"]["name"]))
    )


def test_json_parsing_matches_stdlib(spark):
    def expected_names(body):
        try:
            return [record.get("name") for record in json.loads(body)["items"]]
        except (ValueError, KeyError, TypeError, AttributeError):
            return None

    text = '{"n": -1.5e3, "items": [{"name": "a\\"\\u00fc", "x": [true, {}]}, {"y": null}], "z": 0}'
    bodies = generate_corrupted_copies(text, "{}[]\",:\\' 0\n")
    actual = parse_names_by_body(
        spark, bodies, parse_json(F.col("body"), FIELDS, under="items")
    )
    assert {
        body: actual[body] for body in bodies if actual[body] != expected_names(body)
    } == {}


def test_xml_parsing_matches_stdlib(spark):
    def expected_names(body):
        try:
            return [
                row.get("name") or None
                for row in ElementTree.fromstring(body).iter("row")
            ]
        except ElementTree.ParseError:
            return None

    text = (
        """<a><row name="x&amp;>/"/><!--<row name="no"/>--><rowset><b>"""
        """<row\nname='&#252;"'>t</row><![CDATA[<row/>]]></b></rowset></a>"""
    )
    bodies = generate_corrupted_copies(text, "<>/\"'&=- a")
    actual = parse_names_by_body(spark, bodies, parse_xml(F.col("body"), FIELDS))
    assert {
        body: actual[body] for body in bodies if actual[body] != expected_names(body)
    } == {}


def test_csv_parsing_preserves_special_characters(spark):
    rng, alphabet = random.Random(10), "a,\"'\\ \t\r\n#é"
    names = ["".join(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in range(3000)]
    body = io.StringIO()
    csv.writer(body).writerows(
        (type_id, 1.5, name) for type_id, name in enumerate(names)
    )
    file_data = {
        "file_path": ["lists/turnover/a.csv"],
        "modified_at": [NOW],
        "body": [body.getvalue()],
    }
    records_df = lists.parse_csv_records(
        spark.createDataFrame(pa.table(file_data)), layouts.ITEM_LISTS
    )
    assert collect_rows(
        lists.to_list_entries(records_df), "type_id", "type_name"
    ) == list(enumerate(names))
