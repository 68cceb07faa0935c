"""Validation of JSON scoring requests, as the single-review scoring endpoints answer them.

A request body is parsed once into a VARIANT (``try_parse_json``); field presence, JSON
null and JSON type are told apart with ``variant_get`` / ``schema_of_variant``, so a
number is never mistaken for a string and a missing field never for a null one. All
checks are one narrow projection: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.text import WS_CLASS
from reviewlens.functions.values import INT_STRING, parse_float, parse_int

MAX_TEXT_LENGTH = 10000
VALID_VERSIONS = ["v1", "v2", "v3", "phase1-v1", "phase1-v2", "phase1-v3"]

ERR_JSON = "Invalid JSON body"
ERR_MISSING_TEXT = "Missing required field: text"
ERR_TEXT_TYPE = "Field text must be a string"
ERR_TEXT_BLANK = "Field text must be non-empty"
ERR_TEXT_LONG = f"Field text exceeds max length {MAX_TEXT_LENGTH}"
ERR_NUMERIC = "rating/helpful_vote/verified_purchase must be numeric"
ERR_VERSION = "model_version must be 'v1', 'v2', or 'v3'"

_NUMBER_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def _field(v: Column, name: str) -> Column:
    """The JSON value under key ``name`` of the parsed body ``_v`` (SQL null when absent)."""
    return F.expr(f"variant_get(_v, '$.{name}')")


def _type(x: Column) -> Column:
    return F.schema_of_variant(x)


def _as_double(x: Column) -> Column:
    """A JSON number, boolean or numeric string as float() reads it; null otherwise."""
    t = _type(x)
    return (F.when(t.rlike(_NUMBER_TYPE), F.try_variant_get(x, "$", "double"))
            .when(t == "BOOLEAN", F.try_variant_get(x, "$", "boolean").cast("double"))
            .when(t == "STRING", parse_float(F.try_variant_get(x, "$", "string"))))


def _as_int(x: Column) -> Column:
    """A JSON number (truncated toward zero), boolean or integer string as int() reads it.

    A number beyond the range of BIGINT gives the nearest BIGINT.
    """
    t = _type(x)
    number, string = F.try_variant_get(x, "$", "double"), F.try_variant_get(x, "$", "string")
    least, most = F.lit(-(1 << 63)), F.lit((1 << 63) - 1)
    far = F.when(F.ltrim(string).startswith("-"), least).otherwise(most)
    return (F.when(t == "BIGINT", F.try_variant_get(x, "$", "bigint"))
            .when(t.rlike(_NUMBER_TYPE), F.when(number >= 2.0 ** 63, most).when(number < -(2.0 ** 63), least)
                  .otherwise(number.try_cast("bigint")))
            .when(t == "BOOLEAN", F.try_variant_get(x, "$", "boolean").cast("bigint"))
            .when(t == "STRING", F.coalesce(parse_int(string), F.when(string.rlike(INT_STRING), far))))


def _number_ok(x: Column, parsed: Column) -> Column:
    """Absent is fine; present must parse (JSON null, objects and arrays fail)."""
    return x.isNull() | parsed.isNotNull()


def requested_version(mv: Column) -> Column:
    """Canonical bundle (v1/v2/v3) of a model_version value, null when it is not valid.

    Absent, null, false, 0 and whatever is empty (string, list, object) mean v3; any other string
    is trimmed and lower-cased; a ``phase1-`` prefix is dropped. Other values are not valid.
    """
    t = _type(mv)
    s = F.try_variant_get(mv, "$", "string")
    nothing = (F.when(t == "BOOLEAN", ~F.try_variant_get(mv, "$", "boolean"))
               .when(t.rlike(_NUMBER_TYPE), F.try_variant_get(mv, "$", "double") == 0)
               .otherwise((t == "VOID") | F.to_json(mv).isin("[]", "{}")))
    raw = (F.when(mv.isNull() | nothing, F.lit("v3"))
           .when(t == "STRING", F.when(s == "", F.lit("v3"))
                 .otherwise(F.lower(F.regexp_replace(s, rf"(?U)^[{WS_CLASS}]+|[{WS_CLASS}]+$", "")))))
    return F.when(raw.isin(VALID_VERSIONS), F.regexp_replace(raw, "^phase1-", ""))


def validate_requests(requests: DataFrame, body_col: str = "body", endpoint_col: str = "endpoint") -> DataFrame:
    """Add status, error, parsed inputs and routed bundle to each request row.

    Checks, first failure wins: not a JSON object (400); no ``text`` (400); ``text`` not
    a string (400); blank text (400); longer than 10,000 code points (413); rating /
    helpful_vote not a number, boolean or numeric string, or verified_purchase not a
    number, boolean or integer string (400); for ``predict``, a model_version that is not
    v1/v2/v3 (optionally ``phase1-`` prefixed) (400). Valid rows get 200 and inputs
    (absent -> 0); other rows get null inputs. ``predict_all`` rows get a null bundle.
    """
    # The parsed body comes out of a generator (a one-element explode): predicates on the
    # results are then pushed no lower than the generator, so the body is parsed once per
    # row instead of once per reference inside pushed-down filter expressions.
    # It is parsed as the only item of a list, because the parser ignores what follows a value.
    # Of a repeated key the last value counts.
    requests.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    item = F.try_parse_json(F.concat(F.lit("["), F.col(body_col), F.lit("]")))
    closed = F.col(body_col).rlike(r"\}\s*$")
    only = F.transform(F.array(item), lambda x: F.when(
        closed & F.try_variant_get(x, "$[1]", "variant").isNull(), F.try_variant_get(x, "$[0]", "variant")))
    df = requests.select("*", F.explode(only).alias("_v"))
    v = F.col("_v")
    text_v = _field(v, "text")
    text_s = F.try_variant_get(text_v, "$", "string")
    rating_v, helpful_v, verified_v = _field(v, "rating"), _field(v, "helpful_vote"), _field(v, "verified_purchase")
    df = df.withColumns({
        "_is_obj": F.coalesce(_type(v).startswith("OBJECT"), F.lit(False)),
        "_text_type": _type(text_v),
        "_text": text_s,
        "_rating": _as_double(rating_v),
        "_helpful": _as_double(helpful_v),
        "_verified": _as_int(verified_v),
        "_num_ok": _number_ok(rating_v, _as_double(rating_v)) & _number_ok(helpful_v, _as_double(helpful_v))
        & _number_ok(verified_v, _as_int(verified_v)),
        "_bundle": requested_version(_field(v, "model_version")),
    })
    is_predict = F.col(endpoint_col) != "predict_all"
    checks = [
        (~F.col("_is_obj"), 400, ERR_JSON),
        (F.col("_text_type").isNull(), 400, ERR_MISSING_TEXT),
        (F.col("_text_type") != "STRING", 400, ERR_TEXT_TYPE),
        (F.col("_text").rlike(rf"(?U)^[{WS_CLASS}]*$"), 400, ERR_TEXT_BLANK),
        (F.length("_text") > MAX_TEXT_LENGTH, 413, ERR_TEXT_LONG),
        (~F.col("_num_ok"), 400, ERR_NUMERIC),
        (is_predict & F.col("_bundle").isNull(), 400, ERR_VERSION),
    ]
    status = F.lit(200)
    error = F.lit(None).cast("string")
    for cond, code, message in reversed(checks):
        status = F.when(cond, F.lit(code)).otherwise(status)
        error = F.when(cond, F.lit(message)).otherwise(error)
    df = df.withColumns({"status": status.cast("int"), "error": error})
    ok = F.col("status") == 200
    out = df.withColumns({
        "text": F.when(ok, F.col("_text")),
        "rating": F.when(ok, F.coalesce(F.col("_rating"), F.lit(0.0))),
        "helpful_vote": F.when(ok, F.coalesce(F.col("_helpful"), F.lit(0.0))),
        "verified_purchase": F.when(ok, F.coalesce(F.col("_verified"), F.lit(0).cast("bigint"))),
        "bundle": F.when(ok & is_predict, F.col("_bundle")),
    })
    return out.drop(*[c for c in out.columns if c.startswith("_")])
