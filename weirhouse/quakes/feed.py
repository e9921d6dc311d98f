"""Parse and flatten API responses.

A response has a `fetch_id`, `network`, `feed_date`, `fetched_at`, `http_status` and `body`. Callers specify
the fields they need, and only those are parsed and shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, get, md5, posexplode

from weirhouse.functions.json import parse_json
from weirhouse.functions.text import normalize_text
from weirhouse.operators.collapse import get_latest_rows
from weirhouse.sources.tables import read_table

# An earthquake is strong if its magnitude exceeds this threshold.
STRONG_MAGNITUDE = 5

RESPONSE_SCHEMA = "fetch_id bigint, network string, feed_date date, fetched_at timestamp_ntz, http_status int, body string"
DOCUMENT_KEY = ["network", "feed_date"]

# Feature property types, and coordinate names in array order.
_PROPERTIES = {
    "time": "bigint",
    "updated": "bigint",
    "place": "string",
    "mag": "double",
    "felt": "bigint",
    "tsunami": "bigint",
    "url": "string",
}
COORDINATES = ("longitude", "latitude", "depth")


def document_type(fields: Sequence[str]) -> str:
    """Build the document's DDL type, with features pruned to `id` and the given properties and coordinates."""
    field_defs = ["id string"]
    if properties := [
        f"{name} {_PROPERTIES[name]}" for name in fields if name not in COORDINATES
    ]:
        field_defs.append(f"properties struct<{', '.join(properties)}>")
    if len(properties) < len(fields):
        field_defs.append("geometry struct<coordinates array<double>>")
    return f"struct<features array<struct<{', '.join(field_defs)}>>>"


def flatten(documents: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Explode `features` into one row per feature, with its `position`, `id` and the given fields."""
    passthrough_cols = [name for name in documents.columns if name != "features"]
    field_cols = [
        (
            get("feature.geometry.coordinates", COORDINATES.index(name)).alias(name)
            if name in COORDINATES
            else col(f"feature.properties.{name}")
        )
        for name in fields
    ]
    exploded = documents.select(
        *passthrough_cols, posexplode("features").alias("position", "feature")
    )
    return exploded.select(*passthrough_cols, "position", "feature.id", *field_cols)


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "quake_feed", RESPONSE_SCHEMA)


def parse_valid_responses(
    responses: DataFrame, fields: Sequence[str] = ()
) -> DataFrame:
    """Filter to responses with status 200 and a valid JSON body, and add the parsed `features`."""
    parsed = parse_json(
        responses.where(col("http_status") == 200), "body", document_type(fields)
    )
    return parsed.where("is_json").select(*responses.columns, "doc.features")


def extract_reported_features(responses: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Extract features from every valid response, including those superseded by a refetch."""
    return flatten(
        parse_valid_responses(responses, fields).select(
            "fetch_id", "fetched_at", "features"
        ),
        fields,
    )


def extract_daily_features(responses: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Extract features from the latest valid response per network and day."""
    documents = parse_valid_responses(responses, fields).select(
        *DOCUMENT_KEY, "fetch_id", "features"
    )
    return flatten(get_latest_rows(documents, DOCUMENT_KEY, ["fetch_id"]), fields)


def is_strong() -> Column:
    return col("mag") > STRONG_MAGNITUDE


def place_hash() -> Column:
    """Hash `place` into a grouping and join key, ignoring case and leading or trailing spaces."""
    return md5(normalize_text(col("place")))
