"""Server ids from logged answers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsrelay.functions.json import member, parse_json_text, scalar_text

# A parenthesised group that ends the Location header, e.g. Things('ab12').
_FINAL_GROUP = r"\(([^)]+)\)$"


def id_from_location(location: Column) -> Column:
    group = F.regexp_extract(location, _FINAL_GROUP, 1)
    return F.when(location.rlike(_FINAL_GROUP), F.regexp_replace(group, r"^'+|'+$", ""))


def with_server_id(df: DataFrame, body: str = "body", location: str = "location", out: str = "id") -> DataFrame:
    """Add ``out``, the id a server gave: from the JSON body first, the Location header second.

    In an object body ``@iot.id`` counts before ``id``; one that is null counts as missing.

    Staged projections parse each body once and type each id member once,
    instead of repeating the parse in every branch of one expression.
    """
    keep = df.columns
    staged = df.withColumn("_doc", parse_json_text(F.col(body)))
    staged = staged.select(
        *keep,
        F.schema_of_variant("_doc").startswith("OBJECT").alias("_object"),
        member(F.col("_doc"), "@iot.id").alias("_iot"),
        member(F.col("_doc"), "id").alias("_plain"),
    )
    staged = staged.select(
        *keep, "_object", "_iot", "_plain",
        F.schema_of_variant("_iot").alias("_iot_kind"),
        F.schema_of_variant("_plain").alias("_plain_kind"),
    )
    iot_ok = F.coalesce(F.col("_object"), F.lit(False)) & F.col("_iot").isNotNull() & (F.col("_iot_kind") != "VOID")
    plain_ok = F.coalesce(F.col("_object"), F.lit(False)) & F.col("_plain").isNotNull() & (F.col("_plain_kind") != "VOID")
    resolved = (
        F.when(iot_ok, scalar_text(F.col("_iot"), F.col("_iot_kind")))
        .when(plain_ok, scalar_text(F.col("_plain"), F.col("_plain_kind")))
        .otherwise(id_from_location(F.col(location)))
    )
    return staged.select(*keep, resolved.alias(out))
