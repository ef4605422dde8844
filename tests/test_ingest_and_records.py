"""Places, status and raw-JSON ingest, the tweet JSON codec and the reject reasons."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from moodflow.functions.places import city_state
from moodflow.operators import ingest as IN
from moodflow.operators import records as RC
from tests import fixtures as fx

PLACE_CASES = [
    ("city", "Austin", "Austin, TX", "Austin", "TX"),
    ("city", "Austin", "Austin ,TX", "Austin", "TX"),
    ("city", "Austin", "Austin, TX,", "Austin", "TX"),
    ("city", "Austin", "Austin, TX ", "Austin", "TX "),
    ("city", "Austin", "Austin, Texas", "Austin", "Texas"),
    ("city", "Austin", "Austin,", "", ""),
    ("city", "Austin", "Austin, TX, USA", "", ""),
    ("city", "Austin", " Austin, TX", "", ""),
    ("city", "austin", "Austin, TX", "", ""),
    ("admin", "Texas", "Texas, USA", "", ""),
    ("city", "Austin", "Austin, TX, ,", "Austin", "TX"),
    ("city", "", "", "", ""),
]


@pytest.mark.parametrize("ptype,name,full,city,state", PLACE_CASES)
def test_city_state(spark, ptype, name, full, city, state):
    df = spark.createDataFrame([(ptype, name, full)], "t string, n string, f string")
    r = df.select(city_state(F.col("t"), F.col("n"), F.col("f")).alias("cs")).first().cs
    assert (r.city, r.stateCode) == (city, state)


def test_status_ingest(spark):
    rows = [
        fx.status(1, "no place"),
        fx.status(2, "null name", ("United States", "city", "Austin, TX", None), tags=["B", "a", "B", "", None]),
        fx.status(3, "retweet", ("Ruvane", "city", "Nifak, JK", "Nifak"), retweet_of=9),
        fx.status(4, None, ("Ruvane", None, None, None)),
        fx.status(5, "no entities", ("Ruvane", "city", "Nifak, JK", "Nifak"), tags=None),
    ]
    out = {r.id: r for r in IN.status_ingest(fx.statuses(spark, rows)).collect()}
    assert sorted(out) == ["2", "3", "4", "5"]
    assert (out["2"].countryCode, out["2"].city, out["2"].stateCode) == ("United States", "", "")
    assert out["2"].hashtags == ["", "B", "a"]
    assert out["3"].retweet is True and (out["3"].city, out["3"].stateCode) == ("Nifak", "JK")
    assert out["4"].text is None and (out["4"].countryCode, out["4"].city, out["4"].stateCode) == ("Ruvane", "", "")
    assert out["5"].hashtags == []
    sets = {r.id: r.hashtags for r in IN.hashtag_sets(fx.statuses(spark, rows)).collect()}
    assert sets[1] is not None and sets[1] == [] and sets[2] == ["", "B", "a"]


def _payload(**kw):
    # A made-up API post for the tests; keyword arguments replace fields (... removes one).
    base = {
        "id": 1, "id_str": "1", "text": "hello", "retweeted": False,
        "place": {"place_type": "city", "name": "Austin", "full_name": "Austin, TX", "country_code": "US", "country": "United States"},
        "entities": {"hashtags": [{"text": "A"}, {"text": "a"}, {"text": "A"}, {"text": ""}, {"text": 7}]},
    }
    base.update(kw)
    return json.dumps({k: v for k, v in base.items() if v is not ...})


RAW_CASES = [
    (_payload(), "kept", ["A", "a"]),
    (_payload(place=...), "wrong_shape", None),
    (_payload(place=None), "wrong_shape", None),
    (_payload(place={"place_type": "city", "name": None, "full_name": "Austin, TX", "country_code": "US"}), "wrong_shape", None),
    (_payload(id_str=1), "wrong_shape", None),
    (_payload(retweeted="false"), "wrong_shape", None),
    (_payload(entities=...), "kept", []),
    ("[1]", "not_object", None),
    ("null", "not_object", None),
    ("{}", "wrong_shape", None),
    ('{"id_str": "1", "text": "tru', "malformed", None),
]


@pytest.mark.parametrize("payload,outcome,tags", RAW_CASES)
def test_raw_json_ingest_and_rejects(spark, payload, outcome, tags):
    import datetime as dt

    df = spark.createDataFrame([(payload, dt.datetime(2026, 1, 1))], "payload string, received_at timestamp")
    kept = IN.raw_json_ingest(df, on_malformed="drop").collect()
    rejects = IN.raw_json_rejects(df).collect()
    if outcome == "kept":
        assert len(kept) == 1 and not rejects
        r = kept[0]
        assert (r.id, r.countryCode, r.city, r.stateCode, r.retweet) == ("1", "US", "Austin", "TX", False)
        assert r.hashtags == tags
    else:
        assert not kept and [r.reason for r in rejects] == [outcome]


def test_raw_json_malformed_fails_by_default(spark):
    import datetime as dt

    df = spark.createDataFrame([("{bad", dt.datetime(2026, 1, 1))], "payload string, received_at timestamp")
    with pytest.raises(Exception):
        IN.raw_json_ingest(df).collect()


# A made-up seven-field tweet for the tests.
GOOD = {"id": "1", "text": "t", "hashtags": ["b", "a", "b"], "retweet": False, "countryCode": "", "stateCode": "", "city": ""}

DECODE_CASES = [
    (json.dumps(GOOD), True),
    (json.dumps({**GOOD, "sentiment": "3"}), True),
    (json.dumps({**GOOD, "hashtags": []}), True),
    (json.dumps({k: v for k, v in GOOD.items() if k != "city"}), False),
    (json.dumps({**GOOD, "text": None}), False),
    (json.dumps({**GOOD, "id": 1}), False),
    (json.dumps({**GOOD, "retweet": "false"}), False),
    (json.dumps({**GOOD, "hashtags": ["a", None]}), False),
    (json.dumps({**GOOD, "hashtags": ["a", 1]}), False),
    (json.dumps({**GOOD, "hashtags": [None]}), False),
    (json.dumps({**GOOD, "hashtags": "a"}), False),
    ("[1]", False),
    (None, False),
]


@pytest.mark.parametrize("value,ok", DECODE_CASES)
def test_decode_records(spark, value, ok):
    df = spark.createDataFrame([(value,)], "value string")
    out = RC.decode_records(df, on_malformed="drop").collect()
    assert len(out) == (1 if ok else 0)
    if ok:
        assert out[0].hashtags == sorted(set(json.loads(value)["hashtags"]))


def test_decode_reasons_and_malformed(spark):
    df = spark.createDataFrame([("{bad",), ("",), ("[1]",), (None,), (json.dumps(GOOD),)], "value string")
    t, reason = RC.decode_outcome("value")
    got = [r.reason for r in df.select(reason.alias("reason")).collect()]
    assert got == ["malformed", "malformed", "wrong_shape", "null_value", None]
    with pytest.raises(Exception):
        RC.decode_records(df).collect()


def test_scored_record_has_string_sentiment(spark):
    df = fx.tweets(spark, [fx.tweet("5", "good", hashtags=["x"])]).withColumn("sentiment", F.lit(3))
    v = json.loads(RC.scored_records(df).first().value)
    assert list(v) == ["id", "text", "hashtags", "retweet", "countryCode", "stateCode", "city", "sentiment"]
    assert v["sentiment"] == "3"


def test_encode_writes_nulls(spark):
    df = fx.tweets(spark, [("1", None, ["a"], False, "", "", "")])
    r = RC.encode_records(df).first()
    assert r.key == "1" and json.loads(r.value)["text"] is None


TEXT = st.text(alphabet=st.sampled_from(list("aZ é\"\\/\n\t#_1😀")), max_size=12)


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(TEXT, TEXT, st.lists(TEXT, max_size=3), st.booleans(), TEXT, TEXT, TEXT), min_size=1, max_size=5))
def test_decode_undoes_encode(spark, rows):
    rows = [(a, b, sorted(set(c)), d, e, f, g) for a, b, c, d, e, f, g in rows]
    df = fx.tweets(spark, rows)
    back = RC.decode_records(RC.encode_records(df))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
