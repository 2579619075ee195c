import datetime as dt
import json
import math

from pricecast.functions.json_text import is_strict_array
from pricecast.operators import registry, requests
from pricecast.schema import MODEL_REGISTRY_SCHEMA, SCORE_REQUESTS_SCHEMA

T0 = dt.datetime(2021, 1, 1)


def models(spark):
    rows = [
        ("R_MODEL", 1, "R", "run1", T0, "linear", "uri", [("Year", "integer"), ("x", "double")], "{}", "{}", 0.5,
         [("Year", 0.001), ("x", 2.0)]),
        ("B_MODEL", 1, "B", "run2", T0, "linear", "uri", [("flag", "boolean"), ("n", "long")], "{}", "{}", 1.0,
         [("flag", 3.0), ("n", 1.0)]),
    ]
    return registry.serving_models(spark.createDataFrame(rows, MODEL_REGISTRY_SCHEMA))


def reqs(spark, rows):
    out = [(rid, region, body, T0, T0 + dt.timedelta(seconds=k)) for k, (rid, region, body) in enumerate(rows)]
    return spark.createDataFrame(out, SCORE_REQUESTS_SCHEMA)


# made up for the test: records as a client would send them, loose and broken ones included
CASES = [
    ('{"Year": 2017, "x": 1.5}', None),
    ('{"Year": "2017", "x": "1.5", "extra": 1}', None),
    ('{"Year": 2017.0, "x": 1}', None),
    ('{"Year": 2017}', "missing"),
    ('{"Year": 2017, "x": null}', "null"),
    ('{"Year": 2017, "x": "abc"}', "not_a_number"),
    ('{"Year": 2017.5, "x": 1.5}', "not_whole"),
    ('{"Year": 3000000000, "x": 1.5}', "out_of_range"),
]


def test_validation_table(spark):
    rows = [(i, "R", f"[{rec}]") for i, (rec, _) in enumerate(CASES)]
    checked = requests.checked_requests(reqs(spark, rows), models(spark))
    status = {r.request_id: (r.status, r.reason, r.records, r.bad_records) for r in requests.validation_summary(checked).collect()}
    for i, (_, problem) in enumerate(CASES):
        if problem is None:
            assert status[i] == ("accepted", None, 1, 0)
        else:
            assert status[i] == ("rejected", "invalid_record", 1, 1)
    details = {(r.request_id, r.field): r.problem for r in requests.rejected_details(checked).collect()}
    assert details == {(i, "x" if p in ("missing", "null", "not_a_number") else "Year"): p for i, (_, p) in enumerate(CASES) if p}


def test_order_of_a_records_fields_does_not_matter(spark):
    # made up for the test: one record in the model's order, in another one and with more fields
    records = ['{"Year": 2017, "x": 1.5}', '{"x": 1.5, "Year": 2017}', '{"id": 7, "Year": 2017, "x": 1.5}']
    checked = requests.checked_requests(reqs(spark, [(i, "R", f"[{r}]") for i, r in enumerate(records)]), models(spark))
    assert [r.prediction for r in requests.accepted_predictions(checked).collect()] == [[0.5 + 2017 * 0.001 + 2.0 * 1.5]] * 3


def test_strict_arrays(spark):
    # made up for the test: bodies that a lenient reader takes for arrays
    strict = ['[]', ' [{"a": true}, {"b": null}] ', '["] x", "\\" NaN", 1e5, -2.5E-3]', "[\n]\n", '[{"é": [1]}]']
    loose = ['{"a": 1}', "[NaN]", "[1] 2", '[1] [2]', '[{"a": 1} {"b": 2}]', "[truex]", "[Infinity]", "[1", '["a"] "b"', "[1] x"]
    texts = spark.createDataFrame([(t,) for t in strict + loose], "text string")
    got = {r[0] for r in texts.where(is_strict_array(texts["text"])).collect()}
    assert got == set(strict)


def test_order_of_checks_and_empty_bodies(spark):
    rows = [
        (1, "Nowhere", "not json"),  # unknown region first, before the body is read
        (2, "R", '[{"Year": 1, "x": 1}'),  # truncated
        (3, "R", None),
        (4, "R", "[]"),
        (5, "R", "[1, 2]"),
        (6, None, "[]"),
        (7, "r", "[]"),  # region match is exact
    ]
    got = {r.request_id: (r.status, r.reason) for r in requests.validation_summary(requests.checked_requests(reqs(spark, rows), models(spark))).collect()}
    assert got == {
        1: ("rejected", "unknown_region"), 2: ("rejected", "malformed_body"), 3: ("rejected", "malformed_body"),
        4: ("accepted", None), 5: ("rejected", "malformed_body"), 6: ("rejected", "unknown_region"), 7: ("rejected", "unknown_region"),
    }
    unknown = {r.request_id for r in requests.unknown_region_requests(reqs(spark, rows), models(spark)).collect()}
    assert unknown == {1, 6, 7}


def test_one_bad_record_rejects_request_and_scoring_reads_types(spark):
    body_ok = json.dumps([{"Year": 2017, "x": 1.5}, {"Year": "2018", "x": "2"}])
    body_bad = json.dumps([{"Year": 2017, "x": 1.5}, {"Year": 2017}])
    body_b = json.dumps([{"flag": True, "n": 4}, {"flag": False, "n": "5"}, {"flag": "true", "n": 1}])
    rows = [(1, "R", body_ok), (1, "R", body_ok), (2, "R", body_bad), (3, "B", body_b), (4, "B", json.dumps([{"flag": True, "n": 4}]))]
    checked = requests.checked_requests(reqs(spark, rows), models(spark))
    responses = {r.request_id: r for r in requests.accepted_predictions(checked).collect()}
    assert set(responses) == {1, 4}  # 2 has a missing field, 3 has text where a boolean is due
    p = responses[1].prediction
    assert math.isclose(p[0], 0.5 + 0.001 * 2017 + 2.0 * 1.5) and math.isclose(p[1], 0.5 + 0.001 * 2018 + 4.0)
    assert responses[4].prediction == [8.0]
    flat = requests.prediction_rows(requests.accepted_predictions(checked)).collect()
    assert sorted((r.request_id, r.pos) for r in flat) == [(1, 0), (1, 1), (4, 0)]
    assert all(r.model_version == 1 for r in flat)


def test_record_rows_and_fields(spark):
    body = '[{"b":1,"a":"x","c":2021.0,"d":true,"e":null,"f":"1.5"}, {"z": 3}]'
    df = reqs(spark, [(1, "R", body), (1, "R", body), (2, "R", "[1]")])
    recs = requests.request_records(df).orderBy("pos").collect()
    assert [(r.request_id, r.pos) for r in recs] == [(1, 0), (1, 1)]
    assert recs[0].record_json.startswith('{"b":1,"a":"x"')
    fields = {r.field: (r.value_text, r.value_double) for r in requests.record_fields(requests.request_records(df)).collect() if r.pos == 0}
    assert fields["a"] == ("x", None) and fields["b"] == ("1", 1.0) and fields["d"] == ("true", 1.0)
    assert fields["e"] == (None, None) and fields["f"] == ("1.5", 1.5) and fields["c"][1] == 2021.0


def test_numbers_keep_their_spelling(spark):
    body = '[{"a": 10886432.15, "b":1.50, "c":"x 1.50, \\"2.0\\": 3", "d":[1.0,-2e5], "e":1E+2}]'
    records = requests.request_records(reqs(spark, [(1, "R", body)]))
    assert records.first().record_json == '{"a":10886432.15,"b":1.50,"c":"x 1.50, \\"2.0\\": 3","d":[1.0,-2e5],"e":1E+2}'
    texts = {r.field: r.value_text for r in requests.record_fields(records).collect()}
    assert texts == {"a": "10886432.15", "b": "1.50", "c": 'x 1.50, "2.0": 3', "d": "[1.0,-2e5]", "e": "1E+2"}


def test_bodies_that_only_lenient_readers_accept(spark):
    bodies = ['[{"x":1}] xyz', '[{"x":NaN}]', "[null]", '[{"x":1}] []', '[{"x":-Infinity}]', ' [{"x":1, "Year": 2}]\n', '[{"x":"NaN] x","Year":1e0}]']
    summary = requests.validation_summary(requests.checked_requests(reqs(spark, [(i, "R", b) for i, b in enumerate(bodies)]), models(spark)))
    assert [r.reason for r in summary.orderBy("request_id").collect()] == ["malformed_body"] * 5 + [None, "invalid_record"]


def test_large_integers_are_exact(spark):
    values = ["9223372036854775807", "-9223372036854775808", "9223372036854775808", "9007199254740993.5", '"9223372036854775807"', "1e3", "1e30"]
    rows = [(i, "B", f'[{{"flag": true, "n": {v}}}]') for i, v in enumerate(values)]
    checked = requests.checked_requests(reqs(spark, rows), models(spark))
    found = {r.request_id: r.problem for r in requests.rejected_details(checked).collect()}
    assert found == {2: "out_of_range", 3: "not_whole", 6: "out_of_range"}


def test_private_use_characters_stay_in_texts(spark):
    from pricecast.functions.json_text import unmarked, with_marked_numbers
    from pyspark.sql import functions as F

    mark, slash = "\ue000", "\\"
    body = f'{{"a": "{mark}5", "b": "x{slash}ue000y", "c": 1.50, "d": "{slash}{slash}ue000", "{mark}": "{mark}{mark}"}}'
    row = spark.createDataFrame([(body,)], "body string").select(F.from_json(with_marked_numbers(F.col("body")), "map<string,string>").alias("m"))
    got = row.select(F.transform_keys(F.transform_values("m", lambda _, t: unmarked(t)), lambda k, _: unmarked(k)).alias("m")).first().m
    assert got == {"a": f"{mark}5", "b": f"x{mark}y", "c": "1.50", "d": f"{slash}ue000", mark: mark * 2}


def test_marked_numbers_and_private_characters_in_fields(spark):
    # Made-up values that look like marked numbers or hold the mark itself.
    record = {"a": 1.5, "\ue000b": "\ue0001", "c": "x\ue000", "d": "2", "e": None, "f": True, "g": "\\ue000"}
    body = json.dumps([record]).replace("1.5", "1.50")
    fields = requests.record_fields(requests.request_records(reqs(spark, [(1, "R", body)])))
    got = {r.field: (r.value_text, r.value_double) for r in fields.collect()}
    assert got == {
        "a": ("1.50", 1.5), "\ue000b": ("\ue0001", None), "c": ("x\ue000", None), "d": ("2", 2.0), "e": (None, None), "f": ("true", 1.0), "g": ("\\ue000", None)
    }


def test_requests_are_checked_once(spark, sf001, monkeypatch):
    from pricecast.plans import serving

    sources = []
    publish = serving.versions.publish
    monkeypatch.setattr(serving.versions, "publish", lambda df, *a, **k: sources.append(df._jdf.queryExecution().optimizedPlan().toString()) or publish(df, *a, **k))
    summary = serving.validate_request_records(spark, sf001)
    plans = [*sources, summary._jdf.queryExecution().optimizedPlan().toString()]
    assert sum("from_json" in p for p in plans) == 1
