"""Checks on delivered CSV files: schema inference, header drift and record validation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    arrays_zip,
    bit_and,
    coalesce,
    col,
    count,
    lit,
    lower,
    nullif,
    posexplode,
    size,
    when,
    zeroifnull,
)
from pyspark.sql.types import DoubleType, StringType, StructField

from ledgerloom.entities import ENTITIES, Entity
from ledgerloom.functions.csv import field_at, is_well_quoted, split_fields
from ledgerloom.functions.parsing import (
    INTEGER_PATTERN,
    as_date,
    as_number,
    as_timestamp,
    as_type,
)
from ledgerloom.operators.frames import with_column_once
from ledgerloom.sources.landing import FILE_KEY_COLUMNS, Deliveries

# One bit per candidate type, narrowest first.
_TYPE_BITS = {"bigint": 1, "double": 2, "date": 4, "timestamp": 8}


def infer_schemas(deliveries: Deliveries) -> DataFrame:
    """Infer the narrowest type compatible with all values of each column in each file.

    Each value's compatible types are encoded as a bitmask, and the masks are aggregated with a
    bitwise AND. This covers all files in one pass, and one incompatible value rules out a type.
    """
    value, bits = col("value"), _TYPE_BITS
    type_mask = (
        when(value.rlike(INTEGER_PATTERN), bits["bigint"] | bits["double"])
        .when(as_number(value).isNotNull(), bits["double"])
        .when(as_date(value).isNotNull(), bits["date"] | bits["timestamp"])
        .when(as_timestamp(value).isNotNull(), bits["timestamp"])
        .otherwise(0)
    )
    fields = posexplode(split_fields(col("line_text"))).alias("index", "value")
    column_stats = (
        deliveries.records.select(*FILE_KEY_COLUMNS, fields)
        .filter(value != "")
        .groupBy(*FILE_KEY_COLUMNS, "index")
        .agg(bit_and(type_mask).alias("fits"), count("*").alias("value_count"))
    )
    candidate_types = (
        when(col("fits").bitwiseAND(bit) != 0, name) for name, bit in bits.items()
    )
    header_columns = deliveries.headers.select(
        *FILE_KEY_COLUMNS, posexplode("names").alias("index", "name")
    )
    return header_columns.join(
        column_stats, [*FILE_KEY_COLUMNS, "index"], "left"
    ).select(
        *FILE_KEY_COLUMNS,
        (col("index") + 1).alias("position"),
        nullif("name", lit("")).alias("column_name"),
        coalesce(*candidate_types, lit("string")).alias("inferred_type"),
        zeroifnull("value_count").alias("value_count"),
    )


def detect_header_drift(
    deliveries: Deliveries, entities: Sequence[Entity] = ENTITIES
) -> DataFrame:
    """Return each position where a file's header differs from its entity's declared schema."""
    declared_names = coalesce(
        *(
            when(col("folder") == entity.name, lit(entity.schema.names))
            for entity in entities
        )
    )
    name_pairs = posexplode(arrays_zip("declared", "names")).alias("index", "pair")
    expected = col("expected_name")
    found = col("found_name")
    drift = (
        when(expected.isNull(), "extra")
        .when(found.isNull(), "missing")
        .when(lower(expected) == lower(found), "case")
        .otherwise("renamed")
    )
    return (
        deliveries.headers.withColumn("declared", declared_names)
        .select(*FILE_KEY_COLUMNS, name_pairs)
        .select(
            *FILE_KEY_COLUMNS,
            (col("index") + 1).alias("position"),
            col("pair.declared").alias("expected_name"),
            nullif("pair.names", lit("")).alias("found_name"),
        )
        .filter(~expected.eqNullSafe(found))
        .withColumn("drift", drift)
    )


def validate_records(deliveries: Deliveries, entity: Entity) -> DataFrame:
    """Parse the entity's records into typed fields and a failure ``reason``, null if valid.

    Only the format is checked here. Business rules are applied in the silver layer.
    """
    parse_schema = [
        StructField(field.name, DoubleType()) if field.name == entity.money else field
        for field in entity.schema
    ]
    raw_values = {
        name: field_at("fields", index)
        for index, name in enumerate(entity.schema.names)
    }

    def is_unparseable(name: str) -> Column:
        return raw_values[name].isNotNull() & col(name).isNull()

    is_malformed = ~is_well_quoted(col("line_text")) | (size("fields") != size("names"))
    reason = when(is_malformed, "field_count").when(
        col(entity.key).isNull(), "missing_key"
    )
    if entity.money:
        reason = reason.when(is_unparseable(entity.money), "bad_number")
    for field in entity.schema:
        if field.dataType != StringType():
            reason = reason.when(is_unparseable(field.name), "bad_date")

    parsed = _split_records(deliveries, entity).select(
        "*", *_typed_fields(parse_schema)
    )
    return parsed.select(
        *FILE_KEY_COLUMNS, "line_text", *entity.schema.names, reason.alias("reason")
    )


def parse_records_with_added_fields(
    deliveries: Deliveries, entity: Entity, added_fields: Sequence[str]
) -> DataFrame:
    """Parse declared fields by position and ``added_fields`` by name, then add ``source_file``.

    An added field is located using each file's own header and is null in files that lack it.
    """
    added_columns = (
        field_at("fields", (array_position("names", name) - 1).cast("int")).alias(name)
        for name in added_fields
    )
    return _split_records(deliveries, entity).select(
        *_typed_fields(entity.schema),
        *added_columns,
        col("file_name").alias("source_file"),
    )


def _split_records(deliveries: Deliveries, entity: Entity) -> DataFrame:
    """Return the entity's records with each line split into a ``fields`` array."""
    records = deliveries.records.filter(col("folder") == entity.name)
    return with_column_once(records, "fields", split_fields(col("line_text")))


def _typed_fields(schema: Sequence[StructField]) -> list[Column]:
    return [
        as_type(field_at("fields", index), field.dataType).alias(field.name)
        for index, field in enumerate(schema)
    ]
