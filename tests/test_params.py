import json

from pricecast.operators import params


def entries(spark, rows):
    return spark.createDataFrame(rows, "entry_id long, region string, params string")


def test_number_kinds(spark):
    # made up for the test: parameter values with the odd spellings the files carry
    obj = {"a": "5", "b": "0.25", "c": "-3", "d": "1e-3", "e": "hist", "f": "", "g": ".5"}
    typed = params.typed_params(params.latest_param_entries(entries(spark, [(0, "R", json.dumps(obj))])))
    got = {r.key: (r.kind, r.value_long, r.value_double) for r in typed.collect()}
    assert got["a"] == ("long", 5, None)
    assert got["b"] == ("double", None, 0.25) and got["c"] == ("double", None, -3.0)
    assert got["d"] == ("double", None, 0.001) and got["g"] == ("double", None, 0.5)
    assert got["e"] == ("text", None, None) and got["f"] == ("text", None, None)


def test_latest_object_entry_wins_whole(spark):
    rows = [
        (0, "R", json.dumps({"max_depth": "3", "gamma": "0.1"})),
        (1, "R", json.dumps({"max_depth": "5"})),
        (2, "R", "[1, 2]"),  # not an object: ignored
        (3, "r", json.dumps({"max_depth": "7"})),
    ]
    got = {(r.region, r.key): (r.entry_id, r.value_text) for r in params.latest_param_entries(entries(spark, rows)).collect()}
    assert got == {("R", "max_depth"): (1, "5"), ("r", "max_depth"): (3, "7")}


def test_resolve_defaults_and_flags(spark):
    rows = [
        (0, "A", json.dumps({k: str(v) for k, v in {**params.DEFAULT_PARAMS, "max_depth": 4, "tree_method": "hist"}.items()})),
        (1, "B", json.dumps({"learning_rate": "0", "subsample": "1.5", "max_depth": "-3", "n_estimators": "fast"})),
    ]
    typed = params.typed_params(params.latest_param_entries(entries(spark, rows)))
    regions = spark.createDataFrame([("A",), ("B",), ("C",)], "Region string")
    got = {r.Region: r for r in params.resolve_params(regions, typed).collect()}
    assert got["A"].max_depth == 4 and got["A"].used_defaults is False and got["A"].ignored_keys == ["tree_method"]
    b = got["B"]
    assert (b.learning_rate, b.subsample, b.max_depth, b.n_estimators) == (0.3, 1.0, 6, 100) and b.used_defaults
    assert got["C"].used_defaults is True and got["C"].ignored_keys == []


def test_parameter_json_file(spark, scratch):
    from pricecast.sources.tables import read_parameter_json

    # made up for the test: a tuned-parameter file keyed by region
    path = f"{scratch}/params.json"
    with open(path, "w") as fh:
        json.dump({"A": {"max_depth": "4", "gamma": "0.2"}, "B": {"n_estimators": "50"}}, fh)
    entries = read_parameter_json(spark, path)
    assert sorted((r.entry_id, r.region) for r in entries.collect()) == [(0, "A"), (1, "B")]
    got = {(r.region, r.key): r.value_text for r in params.latest_param_entries(entries).collect()}
    assert got == {("A", "max_depth"): "4", ("A", "gamma"): "0.2", ("B", "n_estimators"): "50"}


def test_values_keep_their_spelling(spark):
    from pricecast.operators.params import latest_param_entries

    entries = spark.createDataFrame([(1, "R", '{"gamma": 1.50, "name": "a 1.50", "n": "07"}')], "entry_id long, region string, params string")
    assert {r.key: r.value_text for r in latest_param_entries(entries).collect()} == {"gamma": "1.50", "name": "a 1.50", "n": "07"}
