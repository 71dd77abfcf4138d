"""Parse raw search responses into hit rows, and set aside bad payloads.

A response's payload is a JSON array of hit objects. Fields are bound by key
name, never by position, since the feed reorders keys, drops some and adds
others. Parsing is JVM-side (``from_json`` and variants). Every reader asks
:func:`is_json_array`, so a payload is either read or set aside, never both.

Responses landed twice are identical rows with the same ``response_id``;
they are reduced to one before parsing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from manchete.schemas import TEXT_COLUMNS

# The nine keys a hit object is expected to carry.
EXPECTED_KEYS = ["title", "media", "date", "datetime", "desc", "link", "img", "site", "reporter"]

# A number outside of strings, after what lies between it and the last one.
_NUMBER = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'
_MARK = "\ufdd0"
"""A code point that Unicode reserves for internal use, so no text has it."""

QUARANTINE_REASONS = ["http_error", "null_payload", "invalid_json", "not_array"]


def distinct_responses(responses: DataFrame) -> DataFrame:
    """One row per response_id (repeated landings are identical copies)."""
    return responses.dropDuplicates(["response_id"])


def is_json(payload) -> F.Column:
    """True when the payload is exactly one JSON value, strictly read.

    The parser ignores text after a complete value. Text that closes one kind of
    bracket early leaves the other open, so the payload must parse in both.
    """
    in_array = F.try_parse_json(F.concat(F.lit("["), payload, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"v":'), payload, F.lit("}")))
    return in_array.isNotNull() & in_object.isNotNull()


def is_json_array(payload) -> F.Column:
    """True when the payload is a valid JSON array (possibly empty)."""
    return F.coalesce(payload.rlike(r"^\s*\[") & is_json(payload), F.lit(False))


def numbers_as_text(payload) -> F.Column:
    """The payload with each number as a marked string, which parsing leaves as written."""
    return F.regexp_replace(payload, _NUMBER, f'$1"{_MARK}$2"')


def unmarked(value) -> F.Column:
    """A parsed value with its marked numbers as they were."""
    return F.regexp_replace(value, f'"?{_MARK}([0-9.eE+-]+)"?', "$1")


def are_objects(payload) -> F.Column:
    """For each element of a valid array payload, whether it is an object."""
    values = F.try_variant_get(F.try_parse_json(payload), "$", "array<variant>")
    return F.transform(values, lambda v: F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False)))


def elements(responses: DataFrame, keep=("response_id", "stock", "extract_date")) -> DataFrame:
    """One row per element of each valid array payload, with its 1-based rank.

    ``element`` is the element's JSON text, its numbers marked; ``is_object`` tells hit objects
    from other elements, which keep their position but carry no fields. A string
    that holds the text of an object is no object.
    """
    arrays = responses.where(is_json_array(F.col("payload")))
    exploded = arrays.select(
        *keep,
        F.posexplode(
            F.arrays_zip(
                F.from_json(numbers_as_text("payload"), "array<string>").alias("element"),
                are_objects(F.col("payload")).alias("is_object"),
            )
        ).alias("pos", "hit"),
    )
    is_object = F.col("hit.is_object")
    return exploded.select(
        *keep,
        (F.col("pos") + 1).cast("int").alias("hit_rank"),
        F.col("hit.element").alias("element"),
        F.when(is_object, F.json_object_keys("hit.element")).alias("keys"),
        is_object,
    )


def bind_fields(elems: DataFrame, keep) -> DataFrame:
    """The six kept fields of each hit object, taken by exact key name.

    A missing key or JSON null gives NULL, a non-string value its JSON text (1.10
    stays 1.10), and unknown keys are ignored.
    """
    fields = F.from_json("element", ", ".join(f"`{c}` string" for c in TEXT_COLUMNS))
    objects = elems.where("is_object").select(*keep, "hit_rank", fields.alias("fields"))
    return objects.select(*keep, "hit_rank", *[unmarked(f"fields.{c}").alias(c) for c in TEXT_COLUMNS])


def records_to_table(responses: DataFrame) -> DataFrame:
    """One row per hit object of every valid array payload."""
    keep = ["response_id", "stock", "extract_date"]
    hits = bind_fields(elements(distinct_responses(responses), keep), keep)
    return hits.select("response_id", "hit_rank", "stock", "extract_date", *TEXT_COLUMNS)


def quarantine(responses: DataFrame) -> DataFrame:
    """Responses that yield no readable hit array, with the reason."""
    payload = F.col("payload")
    reason = (
        F.when(F.col("http_status") != 200, F.lit("http_error"))
        .when(payload.isNull(), F.lit("null_payload"))
        .when(~is_json(payload), F.lit("invalid_json"))
        .when(~is_json_array(payload), F.lit("not_array"))
    )
    flagged = distinct_responses(responses).select(
        "response_id", "stock", "extract_date", "http_status", reason.alias("reason")
    )
    return flagged.where(F.col("reason").isNotNull())


def payload_key_drift(responses: DataFrame) -> DataFrame:
    """Keys seen in hit objects against the nine expected ones."""
    elems = elements(distinct_responses(responses), ["response_id"]).where("is_object")
    keys = elems.select(
        "response_id", F.explode(F.array_distinct("keys")).alias("key_name")
    )
    seen = keys.groupBy("key_name").agg(
        F.count(F.lit(1)).alias("objects"),
        F.count_distinct("response_id").alias("responses"),
    )
    expected = seen.sparkSession.createDataFrame(
        [(k,) for k in EXPECTED_KEYS], "key_name string"
    )
    out = seen.join(expected, "key_name", "full_outer")
    return out.select(
        "key_name",
        F.coalesce("objects", F.lit(0)).cast("bigint").alias("objects"),
        F.coalesce("responses", F.lit(0)).cast("bigint").alias("responses"),
        F.col("key_name").isin(*EXPECTED_KEYS).alias("expected"),
    )
