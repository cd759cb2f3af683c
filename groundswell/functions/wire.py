"""Strict, lossless JSON serialization and parsing for feed frames and topic messages."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    btrim,
    concat,
    explode,
    from_json,
    get,
    lit,
    size,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from groundswell.functions.times import WIRE_TIME_FORMAT
from groundswell.schemas import STRING, record

JSON_WRITE_OPTIONS = {"timestampFormat": WIRE_TIME_FORMAT, "timeZone": "UTC"}
_JSON_READ_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": "unparsed",
    "timeZone": "UTC",
}
_SENTINEL_FIELD = "_seal"


def to_json_bytes(*columns: str) -> Column:
    """Serialize ``columns`` as a UTF-8 JSON object, with UTC timestamps at microsecond precision."""
    return to_json(struct(*columns), JSON_WRITE_OPTIONS).cast("binary")


def format_wire_time(timestamp: Column | str) -> Column:
    """Format ``timestamp`` exactly as it appears in a JSON message."""
    return btrim(to_json(array(timestamp), JSON_WRITE_OPTIONS), lit('["]'))


def parse_json_object(
    text: Column, schema: StructType, *, allow_nan: bool = False
) -> Column:
    """Parse ``text`` into a struct, returning null unless it is exactly one JSON object conforming to ``schema``.

    ``from_json`` ignores anything after the first value, so the text is parsed as an array element between two
    sentinel objects containing its hash. Trailing garbage then becomes a syntax error, and input that closes the
    array or injects elements fails the sentinel check. The hash is stored as a value rather than a key because the
    parser copies its symbol table whenever it encounters a new key. NaN and infinities are not valid JSON and are
    accepted only with ``allow_nan``.

    The result is a generator expression; use it directly in ``select`` or ``withColumn``. Filters on parsed
    fields cannot be pushed down through it, so the text is parsed once regardless of how many fields are tested.
    """
    text_hash = F.hex(xxhash64(text))
    sentinel_json = concat(lit(f'{{"{_SENTINEL_FIELD}":"'), text_hash, lit('"}'))
    envelope = from_json(
        concat(
            lit('{"values":['),
            sentinel_json,
            lit(","),
            text,
            lit(","),
            sentinel_json,
            lit("]}"),
        ),
        record(
            values=ArrayType(record(schema, **{_SENTINEL_FIELD: STRING})),
            unparsed=STRING,
        ),
        _JSON_READ_OPTIONS | {"allowNonNumericNumbers": str(allow_nan)},
    )

    def extract_payload(parsed: Column) -> Column:
        values = parsed["values"]
        sentinel_hashes = array(
            get(values, 0)[_SENTINEL_FIELD], get(values, 2)[_SENTINEL_FIELD]
        )
        is_valid = (
            parsed["unparsed"].isNull()
            & (size(values) == 3)
            & (sentinel_hashes == array_repeat(text_hash, 2))
        )
        fields = (values[1][name].alias(name) for name in schema.names)
        return when(is_valid & get(values, 1).isNotNull(), struct(*fields))

    return explode(transform(array(envelope), extract_payload))
