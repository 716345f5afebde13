"""Agency crosswalk: match an agency's field list to its attribute definitions and link it to the master.

An agency publishes a field list (class, source attribute, destination
attribute, definition) and a separate table of attribute definitions.  Keys
are compared lower-cased with outer white space removed.  The definitions are
reduced to one row per (class, attribute) key before the join, so a list row
never fans out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldbook.functions.columns import is_empty, is_white, match_key, not_true

DO_NOT_PUBLISH = "Do Not Publish"
AGENCY_PREFIX = "gis."
AGENCY_DEPARTMENT = "Public Works"


def crosswalk(field_list: DataFrame, definitions: DataFrame) -> DataFrame:
    """One row per published list row, with the best matching attribute definition.

    ``field_list``: class, source_attribute, destination_attribute, list_definition.
    ``definitions``: class, attribute, definition.
    """
    rows = field_list.where(~F.col("destination_attribute").eqNullSafe(DO_NOT_PUBLISH))
    tracked = rows.select("class").distinct()
    rows = rows.join(tracked, "class", "left_semi")
    defs = definitions.select(
        match_key("class").alias("_ck"), match_key("attribute").alias("_ak"), "definition"
    ).where(F.col("_ck").isNotNull() & F.col("_ak").isNotNull()).groupBy("_ck", "_ak").agg(
        F.max("definition").alias("_definition"), F.lit(True).alias("_hit")
    )
    j = rows.withColumn("_ck", match_key("class")).withColumn("_ak", match_key("source_attribute")).join(
        defs, ["_ck", "_ak"], "left"
    )
    return j.select(
        "class", "source_attribute", "destination_attribute", "list_definition",
        F.col("_definition").alias("attribute_definition"),
        F.col("_hit").isNotNull().alias("attribute_matched"),
    )


def defined(xwalk_col_matched="attribute_matched", definition="list_definition"):
    return F.col(xwalk_col_matched) | ~is_white(definition)


def undefined(xwalk_col_matched="attribute_matched", definition="list_definition"):
    return ~F.col(xwalk_col_matched) | is_white(definition)


def coverage(xwalk: DataFrame) -> DataFrame:
    """All, defined and undefined fields per class and overall ('ALL'); defined and undefined may overlap."""
    per = xwalk.rollup("class").agg(
        F.count(F.lit(1)).alias("all_fields"),
        F.count_if(defined()).alias("defined_fields"),
        F.count_if(undefined()).alias("undefined_fields"),
        F.grouping("class").alias("_total"),
    )
    return per.select(
        F.when(F.col("_total") == 1, F.lit("ALL")).otherwise(F.col("class")).alias("class"),
        "all_fields", "defined_fields", "undefined_fields",
    )


def _linked(xwalk: DataFrame, master: DataFrame) -> DataFrame:
    """Each crosswalk row with the master columnids of the same dataset and destination name."""
    m = master.select(F.col("datasetid").alias("_ds"), match_key("field_name").alias("_fk"), "columnid").where(
        F.col("_fk").isNotNull()
    )
    x = xwalk.withColumn("_ds", F.col("class")).withColumn("_fk", match_key("destination_attribute"))
    return x.join(m, ["_ds", "_fk"], "left")


def link_to_master(xwalk: DataFrame, master: DataFrame) -> DataFrame:
    """Found and missing crosswalk fields per class, linked to the master by dataset and name."""
    keys = master.select(F.col("datasetid").alias("_ds"), match_key("field_name").alias("_fk")).where(
        F.col("_fk").isNotNull()
    ).distinct().withColumn("_found", F.lit(True))
    x = xwalk.withColumn("_ds", F.col("class")).withColumn("_fk", match_key("destination_attribute"))
    j = x.join(keys, ["_ds", "_fk"], "left")
    return j.groupBy("class").agg(
        F.count_if(F.col("_found").isNotNull()).alias("found_fields"),
        F.count_if(F.col("_found").isNull()).alias("missing_fields"),
    )


def submission(xwalk: DataFrame, master: DataFrame) -> DataFrame:
    """Defined, linked crosswalk rows shaped as a definition submission."""
    j = _linked(xwalk.where(defined()), master).where(F.col("columnid").isNotNull())
    return j.select(
        "columnid", F.col("list_definition").alias("field_definition"),
        F.lit("").alias("field_alias"), F.lit("").alias("field_type_flag"),
    )


def tracked_layers(layers: DataFrame, prefix: str = AGENCY_PREFIX) -> DataFrame:
    """``datasetid, _class``: which feature class is published as which dataset, each pair once."""
    known = layers.where(~is_empty("dataset_id") & F.col("layer_name").isNotNull())
    return known.select(F.col("dataset_id").alias("datasetid"), F.concat(F.lit(prefix), F.col("layer_name")).alias("_class")).distinct()


def reconcile_field_list(field_list: DataFrame, layers: DataFrame, master: DataFrame, prefix: str = AGENCY_PREFIX,
                         department: str = AGENCY_DEPARTMENT) -> DataFrame:
    """Per dataset and field name, how often an agency lists the field for publication and how often it is published.

    Names match lower-cased without outer white space.  Only datasets that a layer is published as count.
    List entries are counted per class before they meet the layers, so a long list of one class stays short.
    """
    tracked = tracked_layers(layers, prefix)
    listed = (
        field_list.where((F.col("entry") == "field") & (F.col("destination_attribute") != DO_NOT_PUBLISH))
        .groupBy(match_key("feature_class").alias("_class"), match_key("destination_attribute").alias("field_key"))
        .agg(F.count(F.lit(1)).alias("listed_fields")).join(tracked, "_class")
    )
    published = (
        master.where((F.col("department") == department) & not_true("privateordeleted"))
        .groupBy("datasetid", match_key("field_name").alias("field_key")).agg(F.count(F.lit(1)).alias("published_fields"))
        .join(tracked.select("datasetid").distinct(), "datasetid", "left_semi")
    )
    both = listed.drop("_class").unionByName(published, allowMissingColumns=True).where(~is_empty("field_key"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).alias(c)
    return both.groupBy("datasetid", "field_key").agg(total("listed_fields"), total("published_fields"))
