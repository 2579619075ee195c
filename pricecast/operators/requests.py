"""Scoring requests: validate records against the serving model and score them.

A request carries a region and a JSON array of records (feature name to
value). Each request id counts once, whatever the retries. The body is parsed
once into ``array<map<string,variant>>``, which keeps the JSON kind of each
value (number, text, boolean, null), and every check and prediction is a
higher-order expression over that array and the model's signature. Nothing is
exploded to field level unless a query asks for field rows, and nothing leaves
the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricecast.functions.json_text import is_strict_array, unmarked, unmarked_value, with_marked_numbers
from pricecast.functions.parsing import lenient_double
from pricecast.schema import REGION

RECORDS_SCHEMA = "array<map<string,variant>>"
RECORD_SCHEMA = "map<string,variant>"

UNKNOWN_REGION = "unknown_region"
MALFORMED_BODY = "malformed_body"
INVALID_RECORD = "invalid_record"

INT32 = (-(2**31), 2**31 - 1)
INT64 = (-(2**63), 2**63 - 1)
# Wide enough for every 64-bit integer, with room for the digits after the point.
EXACT = "decimal(38,18)"
_NUMERIC_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def unique_requests(requests: DataFrame) -> DataFrame:
    """One row per request id; retries and copies collapse map-side."""
    return requests.groupBy("request_id").agg(
        F.any_value("region").alias("region"),
        F.any_value("body").alias("body"),
        F.min("received_at").alias("received_at"),
    )


def parse_records(body: Column) -> Column:
    """The body as an array of records, null unless it is a JSON array of objects."""
    # As the one element of an array, the parsed body is computed once and read twice.
    parsed = F.array(F.when(is_strict_array(body), F.from_json(body, RECORDS_SCHEMA)))
    return F.get(F.filter(parsed, lambda records: ~F.exists(records, lambda r: r.isNull())), F.lit(0))


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def _is_numeric(kind: Column) -> Column:
    return kind.startswith("DECIMAL") | kind.isin(*_NUMERIC_KINDS)


def variant_number(v: Column) -> Column:
    """A number for numeric values and numeric text; null otherwise."""
    kind = _kind(v)
    return F.when(_is_numeric(kind), F.try_variant_get(v, "$", "double")).when(
        kind == "STRING", lenient_double(F.try_variant_get(v, "$", "string"))
    )


def variant_value(v: Column) -> Column:
    """A number for numeric values and numeric text, 1 or 0 for booleans."""
    kind = _kind(v)
    flag = F.when(F.try_variant_get(v, "$", "boolean"), F.lit(1.0)).otherwise(F.lit(0.0))
    return F.when(kind == "BOOLEAN", flag).otherwise(variant_number(v))


def _cells(record: Column, fields: Column, cell) -> Column:
    """A struct with the record's value ``v``, its ``kind`` and the entries that ``cell`` names for each field.

    A record that has just these fields in their order needs no search for each name.
    """
    names = fields["name"]
    values = F.when(F.map_keys(record) == names, F.map_values(record)).otherwise(
        F.transform(names, lambda name: F.try_element_at(record, name))
    )
    return F.zip_with(fields, values, lambda f, v: F.struct(v.alias("v"), _kind(v).alias("kind"), *cell(f)))


def _typed_number(cell: Column) -> Column:
    """The cell's value as its field's type reads it: 1 or 0 for a boolean field, else a number."""
    kind = cell["kind"]
    flag = F.when(F.try_variant_get(cell["v"], "$", "boolean"), F.lit(1.0)).otherwise(F.lit(0.0))
    return F.when(F.coalesce(cell["type"] == "boolean", F.lit(False)), F.when(kind == "BOOLEAN", flag)).otherwise(_number(cell))


def _number(cell: Column) -> Column:
    kind = cell["kind"]
    return F.when(_is_numeric(kind), F.try_variant_get(cell["v"], "$", "double")).when(
        kind == "STRING", lenient_double(F.try_variant_get(cell["v"], "$", "string"))
    )


def _exact(cell: Column) -> Column:
    """The value as a decimal, which tells large neighbouring integers apart where doubles can't; for whole-number fields only."""
    kind = cell["kind"]
    exact = F.when(_is_numeric(kind), F.try_variant_get(cell["v"], "$", EXACT)).when(
        kind == "STRING", F.trim(F.try_variant_get(cell["v"], "$", "string")).try_cast(EXACT)
    )
    return F.when(cell["type"].isin("integer", "long"), exact)


def problem_of(cell: Column) -> Column:
    """Why a decoded field fails its signature type, or null when it fits.

    Integer and long take a number or numeric text with a whole value in the
    32- or 64-bit range; float and double take a number or numeric text;
    boolean takes only true or false; other types take any present value.
    """
    t, num, exact = cell["type"], cell["num"], cell["exact"]
    # Numbers without an exact form are beyond 20 digits, or too small to be whole.
    whole = F.coalesce(exact == F.floor(exact), (num % F.lit(1.0)) == 0)
    in_int = F.coalesce(exact.between(*[F.lit(str(n)).cast(EXACT) for n in INT32]), F.lit(False))
    in_long = F.coalesce(exact.between(*[F.lit(str(n)).cast(EXACT) for n in INT64]), F.lit(False))
    integral = (
        F.when(num.isNull(), F.lit("not_a_number"))
        .when(~whole, F.lit("not_whole"))
        .when((t == "integer") & ~in_int, F.lit("out_of_range"))
        .when((t == "long") & ~in_long, F.lit("out_of_range"))
    )
    return (
        F.when(~cell["present"], F.lit("missing"))
        .when(cell["is_null"], F.lit("null"))
        .when(t.isin("integer", "long"), integral)
        .when(t.isin("float", "double"), F.when(num.isNull(), F.lit("not_a_number")))
        .when(t == "boolean", F.when(cell["kind"] != "BOOLEAN", F.lit("not_a_boolean")))
    )


def _plainly_fits(cell: Column) -> Column:
    """Whether the kind of the value alone shows that it fits its field: a JSON number for a float, a JSON boolean for a boolean."""
    kind, t = cell["kind"], cell["type"]
    return F.coalesce((t.isin("float", "double") & _is_numeric(kind)) | ((t == "boolean") & (kind == "BOOLEAN")), F.lit(False))


def record_problems(record: Column, signature: Column) -> Column:
    """Array of (field, problem) for every failing signature field of a record.

    Each field is looked up once. Most fit by their kind; the others' number is
    decoded once and then read as a struct field.
    """
    cells = _cells(record, signature, lambda s: [s["name"].alias("name"), F.lower(s["type"]).alias("type")])
    known = F.transform(
        F.filter(cells, lambda c: ~_plainly_fits(c)),
        lambda c: c.withField("num", _number(c))
        .withField("exact", _exact(c))
        .withField("is_null", F.coalesce(F.is_variant_null(c["v"]), F.lit(False)))
        .withField("present", c["v"].isNotNull() | F.map_contains_key(record, c["name"])),
    )
    checks = F.transform(
        known,
        lambda c: F.struct(c["name"].alias("field"), problem_of(c).alias("problem")),
    )
    return F.filter(checks, lambda c: c["problem"].isNotNull())


def typed_coefficients(signature: Column, coefficients: Column) -> Column:
    """Coefficients with the signature type of their field; built once per model."""
    return F.transform(
        coefficients,
        lambda c: c.withField(
            "type", F.lower(F.try_element_at(F.filter(signature, lambda s: s["name"] == c["name"]), F.lit(1))["type"])
        ),
    )


def predict_record(record: Column, intercept: Column, typed_coefs: Column) -> Column:
    """intercept + sum of weight * value, each value read by its signature type."""
    cells = _cells(record, typed_coefs, lambda c: [c["weight"].alias("weight"), c["type"].alias("type")])
    return F.aggregate(cells, intercept, lambda acc, c: acc + _typed_number(c) * c["weight"])


def record_values(record: Column, signature: Column) -> Column:
    """The record's signature fields as numbers, in signature order."""
    cells = _cells(record, signature, lambda s: [F.lower(s["type"]).alias("type")])
    return F.transform(cells, _typed_number)


def computed_once(rows: DataFrame) -> DataFrame:
    """The same rows, whose costly columns later filters read instead of computing them again."""
    return rows.select(F.inline_outer(F.array(F.struct(*rows.columns))))


def with_models(requests: DataFrame, models: DataFrame) -> DataFrame:
    """Unique requests with their region's serving model (null when none).

    The model table has one row per served region. Spark broadcasts it or
    shuffles both sides by their bytes, and splits the requests of hot regions.
    """
    m = models.select(
        F.col(REGION).alias("region"),
        "model_name",
        F.col("version").alias("model_version"),
        "signature",
        "intercept",
        typed_coefficients(F.col("signature"), F.col("coefficients")).alias("coefficients"),
    )
    return unique_requests(requests).join(m, "region", "left")


def checked_requests(requests: DataFrame, models: DataFrame) -> DataFrame:
    """Requests with parsed records, per-record problems, status and reason."""
    joined = with_models(requests, models).withColumn("records_parsed", parse_records(F.col("body")))
    known = F.col("model_name").isNotNull()
    problems = F.when(
        known,
        F.transform("records_parsed", lambda r: record_problems(r, F.col("signature"))),
    )
    checked = joined.withColumn("problems", problems)
    bad = F.size(F.filter("problems", lambda p: F.size(p) > 0))
    reason = (
        F.when(~known, F.lit(UNKNOWN_REGION))
        .when(F.col("records_parsed").isNull(), F.lit(MALFORMED_BODY))
        .when(bad > 0, F.lit(INVALID_RECORD))
    )
    return computed_once(checked.withColumn("bad_records", F.when(F.col("problems").isNotNull(), bad).cast("int")).withColumn(
        "reason", reason
    ).withColumn("status", F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected"))))


def validation_summary(checked: DataFrame, *more: str) -> DataFrame:
    """Status, reason and record counts per request, and the columns of ``checked`` named in ``more``."""
    return checked.select(
        "request_id",
        "region",
        "status",
        "reason",
        F.when(F.col("records_parsed").isNotNull(), F.size("records_parsed")).cast("int").alias("records"),
        "bad_records",
        *more,
    )


def rejected_requests(checked: DataFrame) -> DataFrame:
    """Rejected requests with their reason and the errors of their records as ``field:problem``."""
    errors = F.flatten(
        F.transform(
            F.coalesce(F.col("problems"), F.array()),
            lambda rec: F.transform(rec, lambda p: F.concat_ws(":", p["field"], p["problem"])),
        )
    )
    return checked.where(F.col("status") == "rejected").select("request_id", "region", "reason", errors.alias("errors"))


def rejected_details(checked: DataFrame) -> DataFrame:
    """(request_id, pos, field, problem) for every failing field of checked requests."""
    rows = checked.where(F.col("problems").isNotNull()).select(
        "request_id", F.posexplode("problems").alias("pos", "p")
    )
    return rows.select("request_id", F.col("pos").cast("int"), F.explode("p").alias("x")).select(
        "request_id", "pos", F.col("x.field").alias("field"), F.col("x.problem").alias("problem")
    )


def accepted_predictions(checked: DataFrame) -> DataFrame:
    """Accepted requests of linear models with their predictions in record order.

    Requests without records need no model, so their empty answers are here too.
    """
    linear = F.col("coefficients").isNotNull() | (F.size("records_parsed") == 0)
    acc = checked.where((F.col("status") == "accepted") & linear)
    preds = F.transform(
        "records_parsed",
        lambda r: predict_record(r, F.col("intercept"), F.col("coefficients")),
    )
    return acc.select("request_id", "region", "model_name", "model_version", preds.alias("prediction"))


def accepted_tree_records(checked: DataFrame) -> DataFrame:
    """One row per record of accepted requests whose model isn't linear, with its field values."""
    acc = checked.where((F.col("status") == "accepted") & F.col("coefficients").isNull())
    values = F.transform("records_parsed", lambda r: record_values(r, F.col("signature")))
    model = ["region", "model_name", F.col("model_version").cast("int").alias("model_version")]
    return acc.select("request_id", *model, F.posexplode(values).alias("pos", "values"))


def accepted_fields(checked: DataFrame, names: list[str]) -> DataFrame:
    """(request_id, region, pos) of every accepted record with a column per name; null where its signature lacks the name."""
    acc = checked.where(F.col("status") == "accepted")
    fields = F.transform(
        "records_parsed", lambda r: F.map_from_arrays(F.col("signature.name"), record_values(r, F.col("signature")))
    )
    rows = acc.select("request_id", "region", F.posexplode(fields).alias("pos", "fields"))
    return rows.select("request_id", "region", "pos", *[F.try_element_at("fields", F.lit(n)).alias(n) for n in names])


def served_values(checked: DataFrame) -> DataFrame:
    """(Region, field, value) of every numeric or boolean signature field of all accepted records."""
    acc = checked.where(F.col("status") == "accepted")
    records = acc.select("region", "signature", F.explode("records_parsed").alias("record"))
    fields = records.select(
        F.col("region").alias(REGION), F.explode(F.arrays_zip("signature", record_values(F.col("record"), F.col("signature")).alias("value"))).alias("f")
    )
    kinds = ("integer", "long", "float", "double", "boolean")
    return fields.where(F.lower("f.signature.type").isin(*kinds)).select(REGION, F.col("f.signature.name").alias("field"), "f.value")


def value_shift(served: DataFrame, trained: DataFrame, margin: float = 1e-5) -> DataFrame:
    """How served values (Region, field, value) differ from the training values of the same field.

    Values within ``margin`` of the training range count as inside it.
    Equal served values are counted first, so a busy region joins its distinct values only.
    """
    key = [REGION, "field"]
    known = trained.where("value is not null").groupBy(*key).agg(
        F.min("value").alias("train_min"), F.max("value").alias("train_max"),
        F.avg("value").alias("mean"), F.stddev_samp("value").alias("deviation"),
    )
    outside = (F.col("value") < F.col("train_min") - margin) | (F.col("value") > F.col("train_max") + margin)
    counted = served.groupBy(*key, "value").agg(F.count(F.lit(1)).alias("n")).join(known, key, "left")
    shifts = counted.groupBy(*key, "train_min", "train_max", "mean", "deviation").agg(
        F.sum("n").alias("records"),
        F.min("value").alias("served_min"),
        F.max("value").alias("served_max"),
        F.sum(F.when(outside, F.col("n")).otherwise(0)).alias("outside"),
        (F.sum(F.col("value") * F.col("n")) / F.sum("n")).alias("served_mean"),
    )
    shift = (F.col("served_mean") - F.col("mean")) / F.col("deviation")
    return shifts.select(
        *key, "records", "served_min", "served_max", "train_min", "train_max",
        F.when(F.col("train_min").isNotNull(), F.col("outside")).alias("outside_range"),
        F.when(F.col("train_min") < F.col("train_max"), shift).alias("mean_shift"),
    )


def gathered_responses(rows: DataFrame) -> DataFrame:
    """Predictions by record put together to one row per request, in record order."""
    ordered = F.array_sort(F.collect_list(F.struct("pos", "prediction")))
    return rows.groupBy("request_id", "region", "model_name", "model_version").agg(
        F.transform(ordered, lambda p: p["prediction"]).alias("prediction")
    )


def request_latency_summary(requests: DataFrame) -> DataFrame:
    """Requests, retries and delays from sending to first arrival, per region and UTC day.

    Copies of a delivery collapse first. Equal delays of a group are counted
    before they are ranked, so the 95th percentile is exact and a busy region
    sorts its distinct delays only.
    """
    deliveries = requests.groupBy("request_id", "received_at").agg(
        F.any_value("region").alias("region"), F.any_value("sent_at").alias("sent_at")
    )
    arrivals = deliveries.groupBy("request_id").agg(
        F.min(F.struct("received_at", "region", "sent_at")).alias("a"), (F.count(F.lit(1)) - 1).alias("retries")
    )
    micros = F.unix_micros("a.received_at")
    group = ["region", "day"]
    delays = (
        arrivals.select(
            F.col("a.region").alias("region"),
            F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int")).alias("day"),
            (micros - F.unix_micros("a.sent_at")).alias("delay"),
            "retries",
        )
        .groupBy(*group, "delay")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("retries").alias("retries"))
    )
    timed = F.when(F.col("delay").isNotNull(), F.col("n"))
    whole = Window.partitionBy(*group)
    ranked = delays.withColumns(
        {"timed": timed, "up_to": F.sum(timed).over(whole.orderBy(F.col("delay").asc_nulls_last())), "all": F.sum(timed).over(whole)}
    )
    high = F.col("delay").isNotNull() & (F.col("up_to") * 100 >= F.col("all") * 95)
    second = F.lit(1e6)
    return ranked.groupBy(*group).agg(
        F.sum("n").alias("requests"),
        F.sum("retries").alias("retries"),
        F.coalesce(F.sum("timed"), F.lit(0)).alias("timed_requests"),
        (F.sum(F.col("delay").cast("decimal(20,0)") * F.col("timed")).cast("double") / F.sum("timed") / second).alias("mean_delay"),
        (F.min(F.when(high, F.col("delay"))) / second).alias("p95_delay"),
        (F.max("delay") / second).alias("max_delay"),
    )


def prediction_rows(responses: DataFrame) -> DataFrame:
    """One row per (request_id, pos) of accepted requests."""
    return responses.select(
        "request_id", "region", "model_name", "model_version", F.posexplode("prediction").alias("pos", "p")
    ).select(
        "request_id",
        F.col("pos").cast("int").alias("pos"),
        "region",
        "model_name",
        F.col("model_version").cast("int").alias("model_version"),
        F.col("p").alias("prediction"),
    )


def response_json(responses: DataFrame) -> DataFrame:
    """Each response rendered as JSON text {region, prediction}."""
    return responses.select(
        "request_id", F.to_json(F.struct("region", "prediction")).alias("response")
    )


def request_records(requests: DataFrame) -> DataFrame:
    """One row per record of each parseable request, with its 0-based position.

    The record text keeps the element's keys in their original order.
    """
    uniq = unique_requests(requests)
    texts = F.transform(F.from_json(with_marked_numbers(F.col("body")), "array<string>"), unmarked)
    ok = parse_records(F.col("body")).isNotNull()
    parsed = computed_once(uniq.select("request_id", "region", F.when(ok, texts).alias("texts")))
    return parsed.select("request_id", "region", F.posexplode("texts").alias("pos", "record_json")).select(
        "request_id", F.col("pos").cast("int").alias("pos"), "region", "record_json"
    )


def record_fields(records: DataFrame) -> DataFrame:
    """One row per field of every record with its text and lenient number.

    The text comes from a string-valued parse (a JSON string unquoted, any
    other value in its JSON spelling, null for JSON null); the number from a
    variant parse, which keeps the JSON kind of the value.
    """
    as_text = F.from_json(with_marked_numbers(F.col("record_json")), "map<string,string>")
    as_text = F.transform_keys(F.transform_values(as_text, lambda _, t: unmarked_value(t)), lambda name, _: unmarked_value(name))
    as_variant = F.from_json(F.col("record_json"), RECORD_SCHEMA)
    both = F.map_zip_with(
        as_text, as_variant, lambda _, t, v: F.struct(t.alias("text"), variant_value(v).alias("number"))
    )
    fields = computed_once(records.select("request_id", "pos", both.alias("fields"))).select("request_id", "pos", F.explode("fields").alias("field", "f"))
    return fields.select(
        "request_id", "pos", "field", F.col("f.text").alias("value_text"), F.col("f.number").alias("value_double")
    )


def unknown_region_requests(requests: DataFrame, models: DataFrame) -> DataFrame:
    """Requests whose region, compared exactly, has no serving model."""
    served = models.select(F.col(REGION).alias("region"))
    return unique_requests(requests).join(served, "region", "left_anti").select("request_id", "region", "received_at")


def feature_map(feature_cols: list[str]) -> Column:
    """The feature row as name -> double (booleans as 1 and 0)."""
    return F.create_map(*[x for n in feature_cols for x in (F.lit(n), F.col(f"`{n}`").cast("double"))])


def score_feature_table(
    features: DataFrame, models: DataFrame, feature_cols: list[str], on: tuple[str, ...] = (REGION,)
) -> DataFrame:
    """Feature rows of served regions scored by their region's model.

    ``on`` names the columns that tell which model is a row's. The prediction is
    null when any weighted feature is null or absent.
    """
    m = models.select(*on, "model_name", F.col("version").alias("model_version"), "intercept", "coefficients")
    # Feature rows are partitioned on Region already; only the model side moves.
    joined = features.join(m, list(on), "inner")
    fmap = feature_map(feature_cols)
    pred = F.aggregate(
        "coefficients", F.col("intercept"), lambda acc, c: acc + c["weight"] * F.try_element_at(fmap, c["name"])
    )
    return joined.withColumn("prediction", pred)
