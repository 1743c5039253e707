"""Campaign parsing and encoding on hand-made records, odd ones included."""

import json

import pytest
from pyspark.sql import functions as F

from adpulse.functions.campaign_json import campaign_struct, encode_campaigns, parse_campaigns
from adpulse.schemas import CAMPAIGN_FIELDS

GOOD = {
    "restaurant_id": "r1",
    "adv_campaign_id": "c1",
    "adv_campaign_content": "Скидка 🍕",
    "adv_campaign_owner": "o",
    "adv_campaign_owner_contact": "o@x",
    "adv_campaign_datetime_start": 100,
    "adv_campaign_datetime_end": 200,
    "datetime_created": 90,
}


def parse_one(spark, value):
    df = spark.createDataFrame([(value,)], "value string")
    return df.select(campaign_struct(F.col("value")).alias("c")).select("c.*").first().asDict()


def test_well_formed_and_reordered(spark):
    assert parse_one(spark, json.dumps(GOOD)) == GOOD
    spaced = "{ " + ", ".join(f'"{k}" :  {json.dumps(v)}' for k, v in reversed(list(GOOD.items()))) + " }"
    assert parse_one(spark, spaced) == GOOD


def test_escaped_and_raw_unicode_agree(spark):
    escaped = json.dumps(GOOD, ensure_ascii=True)
    raw = json.dumps(GOOD, ensure_ascii=False)
    assert parse_one(spark, escaped) == parse_one(spark, raw) == GOOD


def test_type_rules(spark):
    v = dict(GOOD, adv_campaign_datetime_start="100", adv_campaign_datetime_end=1.5, restaurant_id=42)
    got = parse_one(spark, json.dumps(v))
    assert got["adv_campaign_datetime_start"] is None
    assert got["adv_campaign_datetime_end"] is None
    assert got["restaurant_id"] == "42"
    v = dict(GOOD, restaurant_id=True, adv_campaign_id={"x": 1}, adv_campaign_owner=[1], adv_campaign_content="true")
    got = parse_one(spark, json.dumps(v))
    assert got["restaurant_id"] is None and got["adv_campaign_id"] is None and got["adv_campaign_owner"] is None
    assert got["adv_campaign_content"] == "true"
    got = parse_one(spark, json.dumps(dict(GOOD, datetime_created=2**70)))
    assert got["datetime_created"] is None


def test_unusable_values_give_all_nulls(spark):
    # Made-up broken payloads: truncated JSON, heartbeats, non-objects.
    for value in [None, "", "null", "[]", "{}", "[" + json.dumps(GOOD) + "]", json.dumps(GOOD)[:40], "<html>", "ping"]:
        got = parse_one(spark, value)
        assert all(got[c] is None for c in CAMPAIGN_FIELDS), value


def test_names_are_exact_and_extras_ignored(spark):
    got = parse_one(spark, json.dumps({"RESTAURANT_ID": "r", "restaurant_id ": "s", "promo_code": "X", "adv_campaign_id": "c"}))
    assert got["restaurant_id"] is None and got["adv_campaign_id"] == "c"


def test_empty_strings_stay(spark):
    assert parse_one(spark, json.dumps(dict(GOOD, adv_campaign_content="")))["adv_campaign_content"] == ""


def test_encode_then_parse_is_identity(spark):
    rows = [
        dict(GOOD),
        dict(GOOD, adv_campaign_content='quote " backslash \\ newline \n tab \t', restaurant_id=" R1\t"),
        dict(GOOD, adv_campaign_owner=None, adv_campaign_datetime_end=None),
        dict(GOOD, adv_campaign_content="x" * 50_000),
    ]
    df = spark.createDataFrame(rows, "restaurant_id string, adv_campaign_id string, adv_campaign_content string, "
                               "adv_campaign_owner string, adv_campaign_owner_contact string, "
                               "adv_campaign_datetime_start long, adv_campaign_datetime_end long, datetime_created long")
    encoded = encode_campaigns(df.select(*CAMPAIGN_FIELDS))
    values = [r.value for r in encoded.collect()]
    assert all(v.startswith('{"restaurant_id":"') and '","adv_campaign_id":"' in v for v in values)
    assert "Скидка 🍕" in values[0]
    assert "owner\":null" not in values[2] and "adv_campaign_owner\"" not in values[2]
    back = parse_campaigns(encoded, keep=()).collect()
    assert sorted(map(repr, (r.asDict() for r in back))) == sorted(map(repr, (dict(r.asDict()) for r in df.collect())))


def test_values_that_only_resemble_json(spark):
    nothing = dict.fromkeys(CAMPAIGN_FIELDS)
    assert parse_one(spark, "{'restaurant_id':'r'}") == nothing
    assert parse_one(spark, '{"restaurant_id":NaN}') == nothing


@pytest.mark.parametrize("after,accepted", [("", True), (" \n", True), (" x", False), ("}", False), ("] x", False), ('{"restaurant_id":"q"}', False), (',{"restaurant_id":"q"}', False)])
def test_text_after_the_object_rejects_the_record(spark, after, accepted):
    df = spark.createDataFrame([('{"restaurant_id":"r"}' + after,)], "value string")
    want = "r" if accepted else None
    assert parse_campaigns(df, keep=()).first().restaurant_id == want
    assert df.select(campaign_struct(F.col("value")).alias("c")).first().c.restaurant_id == want


@pytest.mark.parametrize("number", ["1.50", "1e2", "-0.0", "1E+3", "12345678901234567890123", "7", "0.10000000000000000000001"])
def test_numbers_in_text_fields_keep_their_text(spark, number):
    body = json.dumps(GOOD)[1:-1].replace('"c1"', number)
    for value in ("{%s}" % body, '{"note": "an \\"adv_campaign_id\\": 9.5, here", %s }' % body):
        assert parse_one(spark, value) == GOOD | {"adv_campaign_id": number}
    assert parse_one(spark, json.dumps(GOOD | {"adv_campaign_id": number})) == GOOD | {"adv_campaign_id": number}


def test_repeated_keys_leave_odd_looking_texts_alone(spark):
    """The last of repeated fields counts, whatever its text begins with."""
    for text in ("{braces} first", "[1]", "true", "1.50", "é" * 20_000 + '\\"' * 20_000, "{" + "\\u0441" * 20_000):
        value = '{"adv_campaign_content": 1.5, "datetime_created": 1, %s' % json.dumps(GOOD | {"adv_campaign_content": text})[1:]
        assert parse_one(spark, value) == GOOD | {"adv_campaign_content": text}
    value = '{"restaurant_id": "x", %s, "restaurant_id": true}' % json.dumps(GOOD)[1:-1]
    assert parse_one(spark, value)["restaurant_id"] is None
