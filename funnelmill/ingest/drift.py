"""Detect schema drift: fields added to or removed from CRM exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    map_keys,
    when,
)

from funnelmill.functions.json_text import with_json_fields
from funnelmill.ingest.export_format import (
    COMMON_FIELDS,
    EXPORT_OBJECTS,
    matches_export_objects,
)
from funnelmill.sources import Source, open_crm


def export_field_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Report the line count, null count and first and last export time of each object's top-level fields.

    ``expected`` is false for fields that have no mirror column, whose values are dropped on load.
    """
    lines = open_crm(spark, source).spread("crm_exports")
    field = col("field_name")
    is_mapped_exprs = [
        when(matches_export_objects(kind), field.isin(*COMMON_FIELDS, *kind.columns))
        for kind in EXPORT_OBJECTS
    ]
    return (
        with_json_fields(lines, "payload")
        .withColumn("field_name", explode(array_distinct(map_keys("fields"))))
        .groupBy("object_name", "field_name")
        .agg(
            count("*").alias("lines"),
            count_if(col("fields")[field].isNull()).alias("null_lines"),
            F.min("exported_at").alias("first_seen"),
            F.max("exported_at").alias("last_seen"),
        )
        .withColumn("expected", coalesce(*is_mapped_exprs, lit(False)))
    )
