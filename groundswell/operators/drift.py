"""Schema drift detection for incoming JSON. Decoders use a fixed schema, so they miss new fields and types.

Each document is first normalized to its shape: the same JSON with string values emptied and numbers zeroed.
Billions of documents share few distinct shapes, and only those are parsed as ``VARIANT`` and flattened by level.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    map_from_arrays,
    md5,
    regexp_replace,
    substring,
    to_json,
    try_parse_json,
    when,
)

from groundswell.functions.times import utc_date
from groundswell.functions.wire import parse_json_object
from groundswell.plans.joins import join_summary
from groundswell.plans.reuse import materialize, materialize_and_measure, union_all
from groundswell.schemas import record
from groundswell.session import session_settings

# Maps the first character of a value in a shape to its JSON type.
_JSON_TYPE_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    '"': "string",
    "0": "number",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}
_STRING_CONTENT_PATTERN = r'(?:[^"\\]++|\\.)*+'
_LEVELS_PER_PASS = 5


def detect_schema_drift(documents: DataFrame) -> DataFrame:
    """Report each ``path`` and ``json_type`` at any depth of the ``json`` column, per ``source`` and ``arrival_date``.

    The input also needs ``arrived_at`` and ``position``, which are used for deduplication. Values that are not a
    single JSON object are skipped, and duplicate keys keep their last value. Each output row has the number of
    ``documents`` containing the field, their ``share`` of the daily total, ``first_seen`` and an ``is_new`` flag.
    """
    day_key = ["source", "arrival_date"]
    field_key = ["source", "path", "json_type"]
    valid_docs = documents.withColumn(
        "parsed", parse_json_object(col("json"), record())
    ).dropna(subset="parsed")
    shapes = materialize(
        valid_docs.select(
            "source", "position", "arrived_at", json_shape("json").alias("shape")
        )
        .distinct()
        .groupBy("source", utc_date("arrived_at").alias("arrival_date"), "shape")
        .agg(count("*").alias("documents"), F.min("arrived_at").alias("earliest"))
        .withColumn("shape_id", md5("shape"))
    )
    with session_settings(
        documents.sparkSession, {"spark.sql.variant.allowDuplicateKeys": "true"}
    ):
        fields = _extract_field_types(shapes.select("shape_id", "shape").distinct())
    field_counts = materialize(
        shapes.join(fields, "shape_id")
        .groupBy(*day_key, "path", "json_type")
        .agg(F.sum("documents").alias("documents"), F.min("earliest").alias("earliest"))
    )
    with_totals = join_summary(
        field_counts,
        shapes.groupBy(*day_key).agg(F.sum("documents").alias("total")),
        day_key,
    )
    return with_totals.join(
        field_counts.groupBy(*field_key).agg(F.min("earliest").alias("first_seen")),
        field_key,
    ).select(
        *day_key,
        "path",
        "json_type",
        "documents",
        (col("documents") / col("total")).alias("share"),
        "first_seen",
        (utc_date("first_seen") == col("arrival_date")).alias("is_new"),
    )


def json_shape(json_col: Column | str) -> Column:
    """Replace every string value in valid JSON with an empty string and every number with 0, preserving keys."""
    strings_masked = regexp_replace(
        json_col,
        rf'("{_STRING_CONTENT_PATTERN}"\s*+:)|("){_STRING_CONTENT_PATTERN}(")',
        "$1$2$3",
    )
    return regexp_replace(
        strings_masked,
        rf'\G(?<kept>(?:"{_STRING_CONTENT_PATTERN}"|[^"\d-]++)*+)-?\d[\d.eE+-]*+',
        "${kept}0",
    )


def _extract_field_types(shapes: DataFrame) -> DataFrame:
    """Return the distinct ``path`` and ``json_type`` of all values in each shape."""
    is_container = col("container").isNotNull()
    level = shapes.select(
        "shape_id", lit("$").alias("path"), try_parse_json("shape").alias("container")
    )
    pass_results = []
    while True:
        levels = [level := _explode_containers(level) for _ in range(_LEVELS_PER_PASS)]
        expanded_levels = [df.withColumn("container", lit(None)) for df in levels[:-1]]
        level, metrics = materialize_and_measure(
            union_all([*expanded_levels, level]), left=count_if(is_container)
        )
        pass_results.append(level.drop("container"))
        if not metrics["left"]:
            return materialize(union_all(pass_results).distinct())


def _explode_containers(df: DataFrame) -> DataFrame:
    """Explode each ``container`` by one level, keeping nested objects and arrays as the next ``container``."""
    children = df.sparkSession.tvf.variant_explode(col("container").outer())
    first_char = substring(to_json("value"), 1, 1)
    return (
        df.filter(col("container").isNotNull())
        .lateralJoin(children)
        .select(
            "shape_id",
            concat("path", coalesce(concat(lit("."), "key"), lit("[]"))).alias("path"),
            map_from_arrays(
                lit(list(_JSON_TYPE_BY_FIRST_CHAR)),
                lit(list(_JSON_TYPE_BY_FIRST_CHAR.values())),
            )[first_char].alias("json_type"),
            when(first_char.isin("{", "["), col("value")).alias("container"),
        )
    )
