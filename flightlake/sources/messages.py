"""Serialize and deserialize rows as keyed JSON messages."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from flightlake.operators.columns import cast_columns, evaluate_once
from flightlake.schemas import Dataset, text_schema

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

JSON_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"

# Randomized so that it cannot collide with a producer's JSON keys.
END_SENTINEL = f"end_{uuid4().hex[:12]}"


def encode_rows(raw: DataFrame, dataset: Dataset) -> DataFrame:
    """Encode each raw row as a message, with every column as a JSON string and nulls as ''."""
    filled = raw.select(*dataset.columns).fillna("").toDF(*dataset.field_names)
    key = F.col(dataset.message_key.upper()) if dataset.message_key else F.lit(None)
    return filled.select(*_message_columns(key, F.struct("*")))


def encode_records(records: DataFrame, dataset: Dataset) -> DataFrame:
    """Encode each ``record`` map as a message, keyed by the dataset's key field if it has one."""
    record = F.col("record")
    key = record[dataset.message_key.upper()] if dataset.message_key else F.lit(None)
    return records.select(*_message_columns(key, record))


def _message_columns(key: Column, value: Column) -> list[Column]:
    return [
        key.cast("binary").alias("msg_key"),
        F.to_json(value).cast("binary").alias("msg_value"),
    ]


def decode_text(
    messages: DataFrame, dataset: Dataset, columns: Sequence[str] | None = None
) -> DataFrame:
    """Decode each message, adding ``is_object`` and ``columns`` (all by default) as strings.

    JSON keys are the upper-case column names, and unquoted numbers keep their original text. A
    payload that is not exactly one UTF-8 JSON object gets ``is_object`` false and null fields.
    """
    columns = dataset.columns if columns is None else columns
    # from_json ignores trailing content after the first value. To detect it, wrap the payload
    # in an array and check that a sentinel appended after it is parsed as the second element.
    payload = _quote_numbers(
        F.try_validate_utf8(F.col("msg_value").cast("string")), dataset
    )
    parsed = F.from_json(
        F.concat(F.lit("["), payload, F.lit(f',{{"{END_SENTINEL}":""}}]')),
        ArrayType(text_schema([*map(str.upper, columns), END_SENTINEL])),
        STRICT_JSON,
    )
    record = F.when(F.get("_pair", 1)[END_SENTINEL].isNotNull(), F.get("_pair", 0))
    fields = F.inline_outer(F.array(record)).alias(*columns, END_SENTINEL)
    return (
        evaluate_once(messages, "_pair", parsed)
        .select(*messages.columns, record.isNotNull().alias("is_object"), fields)
        .drop(END_SENTINEL)
    )


def _quote_numbers(payload: Column, dataset: Dataset) -> Column:
    """Quote numeric field values so the parser does not normalize them, e.g. 1.50 to 1.5."""
    key_lookbehind = rf'(?<="(?:{"|".join(dataset.field_names)})"\s{{0,64}}:)'
    number_pattern = (
        rf":(?=\s*+[-0-9]){key_lookbehind}(\s*+)({JSON_NUMBER})(?=\s*+[,}}])"
    )
    return F.regexp_replace(payload, number_pattern, ':$1"$2"')


def field_names() -> Column:
    """Return the keys of a JSON object payload. This parses the message again."""
    return F.json_object_keys(F.col("msg_value").cast("string"))


def to_bronze_types(raw: DataFrame, dataset: Dataset) -> DataFrame:
    """Cast the dataset's numeric columns to their bronze types, leaving strings unchanged."""
    return cast_columns(raw.select(*dataset.columns), dataset.bronze_types)


def decode_typed(messages: DataFrame, dataset: Dataset) -> DataFrame:
    """Decode each message into a typed bronze row.

    Producers send numbers as JSON strings, which a typed JSON schema would turn into nulls, so
    all fields are decoded as strings before casting.
    """
    return to_bronze_types(decode_text(messages, dataset), dataset)
