"""Readers for raw JSON-lines files, as feeds arrive before landing as tables.

The lines below are made up for the test, malformed ones on purpose.
"""

import json
import os

import pytest

from revlens.plans.cleaning import clean_catalog
from revlens.sources.feeds import read_json_records, scan_json_catalog, scan_text_lines
from revlens.sources.json_lines import parse_json_lines
from revlens.sources.schemas import CATALOG_RECORD, REVIEW_RECORD

LINES = [
    json.dumps({"asin": "P1", "title": "Red Widget", "main_cat": "Tools", "price": "$1.00"}),
    '{"asin": "P2", "title": "trunc',
    "",
    json.dumps({"asin": "P3", "title": "Blue Bolt", "main_cat": "Tools", "also_buy": ["P1"]}),
    "[1, 2]",
]


def _write(scratch):
    folder = os.path.join(scratch, "raw")
    os.makedirs(folder)
    with open(os.path.join(folder, "part-0.jsonl"), "w") as f:
        f.write("\n".join(LINES) + "\n")
    return folder


def test_raw_json_records_drop_malformed_lines(spark, scratch):
    records = read_json_records(spark, _write(scratch), CATALOG_RECORD)
    assert sorted(r.asin for r in records.collect()) == ["P1", "P3"]


def test_text_lines_feed_the_same_cleaning_as_landed_tables(spark, scratch):
    lines = scan_text_lines(spark, _write(scratch))
    assert lines.count() == len(LINES)
    clean = clean_catalog(scan_json_catalog(lines))
    assert sorted((r.product_id, r.product_title) for r in clean.collect()) == [("P1", "Red Widget"), ("P3", "Blue Bolt")]


@pytest.mark.parametrize(
    "line, is_object, overall",
    [
        ('{"asin": "A", "overall": 4.0}', True, 4.0),
        ('{"asin": "A", "overall": "4.0"}', True, None),
        ('{"asin": "A"} junk', False, None),
        ('{"asin": "A"}{"asin": "B"}', False, None),
        ('{"asin": "A"}, {"asin": "B"}', False, None),
        ("{}", True, None),
        ("[]", False, None),
        ("5", False, None),
        ("null", False, None),
        ("", False, None),
        ('{"asin": "A"', False, None),
    ],
)
def test_only_whole_objects_are_records(spark, line, is_object, overall):
    parsed = parse_json_lines(spark.createDataFrame([(line,)], "value string"), REVIEW_RECORD, keep_malformed=True).first()
    assert parsed["is_record"] == is_object
    if is_object:
        assert parsed["overall"] == overall
