import datetime as dt

from pricecast.operators import registry
from pricecast.schema import MODEL_REGISTRY_SCHEMA

SIG = [("x", "double")]
COEF = [("x", 2.0)]


def row(name, version, region, day, signature=SIG, coef=COEF, intercept=1.0):
    return (name, version, region, f"run{name}{version}", dt.datetime(2020, 1, day), "linear", f"uri/{name}/{version}",
            signature, "{}", "{}", intercept, coef)


def test_latest_version_checked_without_fallback(spark):
    rows = [
        row("A", 1, "RA", 1), row("A", 2, "RA", 2),
        row("B", 1, "RB", 1), row("B", 2, None, 3),
        row("C", 1, "RC", 1, signature=[]),
        row("D", 1, "RD", 1, intercept=None),
    ]
    df = spark.createDataFrame(rows, MODEL_REGISTRY_SCHEMA)
    serving = {r.Region: (r.model_name, r.version, r.n_features) for r in registry.latest_usable_models(df).collect()}
    assert serving == {"RA": ("A", 2, 1)}
    skipped = {r.model_name: (r.version, r.skip_reason) for r in registry.unusable_models(df).collect()}
    assert skipped == {"B": (2, "no_region_tag"), "C": (1, "no_signature"), "D": (1, "load_error")}
    versions = {r.model_name: (r.versions, r.latest_version, r.next_version) for r in registry.registry_versions(df).collect()}
    assert versions["A"] == (2, 2, 3)


def test_shared_region_tag_latest_registration_then_name(spark):
    rows = [row("A", 1, "R", 5), row("B", 1, "R", 9), row("C", 1, "S", 5), row("D", 1, "S", 5)]
    df = spark.createDataFrame(rows, MODEL_REGISTRY_SCHEMA)
    got = {r.Region: r.model_name for r in registry.latest_usable_models(df).collect()}
    assert got == {"R": "B", "S": "D"}


def test_input_schema_types(spark):
    sig = [("a", "integer"), ("b", "LONG"), ("c", "timestamp"), ("d", "map"), ("e", "weird"), ("f", None)]
    df = spark.createDataFrame([row("A", 1, "R", 1, signature=sig)], MODEL_REGISTRY_SCHEMA)
    got = [(r.position, r.name, r.sig_type, r.spark_type) for r in registry.model_input_schema(df).orderBy("position").collect()]
    assert got == [(1, "a", "integer", "int"), (2, "b", "long", "bigint"), (3, "c", "timestamp", "timestamp_ntz"),
                   (4, "d", "map", "variant"), (5, "e", "weird", "string"), (6, "f", None, "string")]
