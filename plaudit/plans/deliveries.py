"""Queries over raw deliveries of JSON lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit.jobs.ingest import ingest_businesses
from plaudit.jobs.refresh import SentimentTables
from plaudit.models.frozen import FrozenModel
from plaudit.operators.validation import infer_fields
from plaudit.plans.shared_sql import (
    VALIDATED_REVIEW_LINES_CTE,
    SENTIMENT_COUNTS,
    build_scores_cte,
)
from plaudit.session import scratch_path
from plaudit.sources.tables import read_repartitioned, read_table


def ingest_business_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw business lines into a table with one row per business, and return that table."""
    ingested = ingest_businesses(
        read_repartitioned(spark, data_dir, "business_lines"),
        scratch_path(spark, "businesses"),
    )
    return ingested.accepted.withColumnRenamed("name", "business_name")


INGEST_BUSINESS_DUMP_SQL = """
SELECT line ->> 'business_id' AS business_id, line ->> 'name' AS business_name, line ->> 'state' AS state,
       CAST(line ->> 'stars' AS DOUBLE) AS stars, line ->> 'categories' AS categories,
       count(*) OVER (PARTITION BY business_id) AS n_lines
FROM (SELECT line_id, if(json_valid(raw_line), raw_line, NULL) AS line FROM business_lines)
WHERE json_type(line, '$.business_id') = 'VARCHAR'
  AND coalesce(json_type(line, '$.name'), 'NULL') IN ('NULL', 'VARCHAR')
  AND coalesce(json_type(line, '$.state'), 'NULL') IN ('NULL', 'VARCHAR')
  AND coalesce(json_type(line, '$.categories'), 'NULL') IN ('NULL', 'VARCHAR')
  AND coalesce(json_type(line, '$.stars'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
QUALIFY line_id = max(line_id) OVER (PARTITION BY business_id)
"""


def delivery_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the businesses and scored reviews, merge the raw delivery into them, and count sentiments per business."""
    tables = SentimentTables(
        spark, scratch_path(spark, "tables"), FrozenModel.load(spark, data_dir)
    )
    tables.load_initial(
        read_table(spark, data_dir, "reviews"),
        read_table(spark, data_dir, "businesses"),
    )
    delivery = (
        read_repartitioned(spark, data_dir, name)
        for name in ("review_lines", "business_lines")
    )
    return tables.apply_delivery(*delivery, scratch_path(spark, "refresh"))


DELIVERY_REFRESH_JOB_SQL = f"""
WITH {VALIDATED_REVIEW_LINES_CTE},
delivered AS ({INGEST_BUSINESS_DUMP_SQL}),
listed AS (
    SELECT business_id, business_name, state FROM delivered
    UNION ALL SELECT business_id, name, state FROM businesses ANTI JOIN delivered USING (business_id)
),
versions AS (
    SELECT line_id, ok ->> 'review_id' AS review_id, ok ->> 'business_id' AS business_id, ok ->> 'text' AS text
    FROM checked WHERE ok IS NOT NULL
    UNION ALL SELECT NULL, review_id, business_id, text FROM reviews
),
deciding AS (
    SELECT * FROM versions QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY line_id NULLS FIRST) = 1
),
{build_scores_cte("deciding")}
SELECT business_id, business_name, state, {SENTIMENT_COUNTS}, count(line_id) AS n_new
FROM listed LEFT JOIN scored USING (business_id) GROUP BY ALL
"""


def infer_dump_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inferred type and non-null count of every field in the raw review and business lines."""
    reviews, businesses = (
        read_repartitioned(spark, data_dir, name).select(
            F.lit(name).alias("source"), "raw_line"
        )
        for name in ("review_lines", "business_lines")
    )
    return infer_fields(reviews.union(businesses))


INFER_DUMP_SCHEMA_SQL = """
WITH lines AS (
    SELECT source, if(json_valid(raw_line), raw_line, NULL) AS line
    FROM (
        SELECT 'review_lines' AS source, raw_line FROM review_lines
        UNION ALL SELECT 'business_lines', raw_line FROM business_lines
    )
),
nodes AS (
    SELECT source, replace(substr(node.fullkey, 3), '"', '') AS field_path,
           CASE node.type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'array'
                          WHEN 'OBJECT' THEN 'struct' WHEN 'DOUBLE' THEN 'double' WHEN 'NULL' THEN NULL
                          ELSE if(TRY_CAST(node.atom ->> '$' AS BIGINT) IS NULL, 'double', 'long') END AS kind
    FROM lines, json_tree(line) AS node
    WHERE json_type(line) = 'OBJECT' AND node.fullkey != '$' AND NOT contains(node.fullkey, '[')
),
fields AS (
    SELECT source, field_path,
           CASE WHEN count(DISTINCT kind) = 1 THEN any_value(kind)
                WHEN bool_and(kind IN ('long', 'double')) THEN 'double' ELSE 'string' END AS data_type,
           count(kind) AS n_filled
    FROM nodes GROUP BY source, field_path
)
SELECT * FROM fields AS child WHERE NOT EXISTS (
    FROM fields AS parent
    WHERE parent.source = child.source AND parent.data_type != 'struct'
      AND starts_with(child.field_path, parent.field_path || '.')
)
"""
