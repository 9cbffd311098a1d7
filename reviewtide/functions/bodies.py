"""Strict parsing of response bodies."""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructField, StructType

from reviewtide.schemas import STRING, record

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}
# Randomized so that a response body cannot spoof the sentinel.
SENTINEL_FIELD = f"seal_{uuid.uuid4().hex}"


def parse_strict_json_object(
    body: Column | str, schema: StructType | MapType
) -> Column:
    """Parse a body that is exactly one JSON object; return null for any other body.

    By default, ``from_json`` returns partial results for truncated input and ignores anything
    after the first value. To detect both, the body is wrapped in an array and followed by a
    sentinel. That array parses cleanly, with the sentinel as its second and last element, only
    if the body is a single complete value.
    """
    is_struct = isinstance(schema, StructType)
    element_type = (
        StructType([*schema, StructField(SENTINEL_FIELD, STRING)])
        if is_struct
        else schema
    )
    envelope = F.from_json(
        F.concat(
            F.lit(f'{{"{SENTINEL_FIELD}":['),
            body,
            F.lit(f',{{"{SENTINEL_FIELD}":""}}]}}'),
        ),
        record(**{SENTINEL_FIELD: ArrayType(element_type)}, damage=STRING),
        STRICT_JSON_OPTIONS,
    )

    def extract_payload(parsed: Column) -> Column:
        payload = F.get(parsed[SENTINEL_FIELD], 0)
        sentinel = F.get(parsed[SENTINEL_FIELD], 1)
        is_valid = parsed["damage"].isNull() & sentinel[SENTINEL_FIELD].isNotNull()
        return F.when(
            is_valid, payload.dropFields(SENTINEL_FIELD) if is_struct else payload
        )

    # Bind the envelope to a lambda argument so it is parsed once, however many fields are read.
    return F.get(F.transform(F.array(envelope), extract_payload), 0)
