"""Stored responses of a listing API, parsed into records.

A successful response body is a JSON envelope ``{"data": [record, ...],
"timestamp": ms}``. Parsing is Spark's JSON reader on the body column;
numeric fields are declared as text (the API quotes numbers, and a quoted
number read as a number is null), then converted strictly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scrubline.functions import parse

# One exchange record as the API sends it.
RECORD_SCHEMA = (
    "struct<exchangeId: string, name: string, rank: string, percentTotalVolume: string, volumeUsd: string, "
    "tradingPairs: string, socket: boolean, exchangeUrl: string, updated: bigint>"
)
ENVELOPE_SCHEMA = f"data array<{RECORD_SCHEMA}>, timestamp bigint"
# Columns of the exchanges table, in declared order.
EXCHANGE_COLUMNS = (
    "id",
    "name",
    "rank",
    "percentTotalVolume",
    "volumeUsd",
    "tradingPairs",
    "socket",
    "exchangeUrl",
    "updated",
)
EXCHANGE_SCHEMA = (
    "id string, name string, rank int, percentTotalVolume double, volumeUsd double, "
    "tradingPairs string, socket boolean, exchangeUrl string, updated bigint"
)


def succeeded(responses: DataFrame) -> DataFrame:
    """Responses with status 200."""
    return responses.where(F.col("status_code").eqNullSafe(200))


def failed(responses: DataFrame) -> DataFrame:
    """Responses whose status is not 200, to report or retry."""
    return responses.where(~F.col("status_code").eqNullSafe(200))


def envelope(body: Column) -> Column:
    """The parsed envelope; null for a body that is not a JSON object."""
    return F.from_json(body, ENVELOPE_SCHEMA, {"mode": "PERMISSIVE"})


def with_envelopes(responses: DataFrame) -> DataFrame:
    """Successful responses with ``_env``, the parsed envelope of the body.

    The status filter reaches the scan. Parse once with this, then both
    count invalid bodies and unnest records.
    """
    return succeeded(responses).withColumn("_env", envelope(F.col("body")))


def records_of(enveloped: DataFrame) -> DataFrame:
    """One row per record of each parsed envelope: response_id, requested_at, pos and the record as sent."""
    return enveloped.select(
        "response_id", "requested_at", F.posexplode(F.col("_env.data")).alias("pos", "_r")
    ).select("response_id", "requested_at", F.col("pos").cast("int").alias("pos"), "_r.*")


def raw_records(responses: DataFrame) -> DataFrame:
    """One row per record of each successful envelope: response_id, requested_at, pos and the record as sent."""
    return records_of(with_envelopes(responses))


# First word of Spark's name for a JSON value's type, and the JSON type that it stands for.
JSON_TYPES = {
    "STRING": "string",
    "BIGINT": "number",
    "DECIMAL": "number",
    "DOUBLE": "number",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "OBJECT": "object",
    "ARRAY": "array",
}


def record_formats(responses: DataFrame) -> DataFrame:
    """One row per record of each successful response: requested_at and ``types``.

    ``types`` lists the record's fields, known to the record schema or not,
    with their JSON types, in order of name. If a record repeats a field, its
    last value counts. Elements that are not JSON objects are no records.
    """
    elements = F.from_json("body", "data array<string>")["data"]
    # A text element is not told from an object by its content. Variants refuse repeated fields, so they only serve for this.
    values = F.coalesce(F.from_json("body", "data array<variant>", {"mode": "PERMISSIVE"})["data"], F.array().cast("array<variant>"))
    objects = F.zip_with(elements, values, lambda e, v: F.when(F.schema_of_variant(v) == "STRING", None).otherwise(e))
    texts = succeeded(responses).select("requested_at", F.explode(objects).alias("_text"))
    fields = texts.select("requested_at", F.map_entries(F.from_json("_text", "map<string, variant>")).alias("_fields"))
    names = F.col("_fields.key")
    last = F.filter("_fields", lambda f, i: ~F.array_contains(F.slice(names, i + 2, F.size(names)), f["key"]))
    json_types = F.create_map(*[F.lit(t) for pair in JSON_TYPES.items() for t in pair])
    types = F.transform(
        last,
        lambda f: F.struct(
            f["key"].alias("field"),
            json_types[F.regexp_extract(F.schema_of_variant(f["value"]), "^[A-Z]+", 0)].alias("value_type"),
        ),
    )
    return fields.where("_fields IS NOT NULL").select("requested_at", F.array_sort(types).alias("types"))


def typed_records(raw: DataFrame) -> DataFrame:
    """Records converted to the exchanges table's types.

    rank is an int from numeric text (a JSON number arrives as its text);
    volumes are doubles where null, missing or '' give null and '0' gives 0.0.
    """
    return raw.select(
        "response_id",
        "requested_at",
        "pos",
        F.col("exchangeId").alias("id"),
        "name",
        parse.blank_to_null(F.trim("rank")).try_cast("int").alias("rank"),
        parse.parse_optional_double("percentTotalVolume").alias("percentTotalVolume"),
        parse.parse_optional_double("volumeUsd").alias("volumeUsd"),
        "tradingPairs",
        "socket",
        "exchangeUrl",
        F.col("updated").cast("bigint").alias("updated"),
    )


def invalid_envelope_count() -> Column:
    """Aggregate over :func:`with_envelopes` output: bodies that are not an envelope with a data array."""
    return F.count_if(F.col("_env.data").isNull())


def invalid_envelopes(responses: DataFrame) -> DataFrame:
    """Successful responses whose body is not an envelope with a data array (one count row)."""
    return with_envelopes(responses).agg(invalid_envelope_count().alias("invalid_envelopes"))
