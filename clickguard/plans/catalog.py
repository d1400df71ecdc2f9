"""Item catalog jobs: validate and load, renumber, export, sample."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickguard import schemas
from clickguard.operators import catalog
from clickguard.plans.reference_sql import VALID_ITEMS
from clickguard.session import work_folder
from clickguard.sinks.files import load_or_create, read_items_csv, read_json, write_items_csv
from clickguard.sinks.jdbc import export_items_json
from clickguard.sinks.versions import read_version, write_version
from clickguard.sources.items import split_concatenated_json
from clickguard.sources.tables import read_table

log = logging.getLogger(__name__)


def load_items(items: DataFrame, path: str) -> DataFrame:
    """Check the rows once and write them to ``status=valid`` and ``status=rejected`` folders; returns the valid items."""
    status = F.when(F.size("reasons") == 0, "valid").otherwise("rejected")
    catalog.checked_items(items).withColumn("status", status).write.mode("overwrite").partitionBy("status").parquet(path)
    return items.sparkSession.read.parquet(path).where("status = 'valid'").select(*catalog.ITEM_COLUMNS)


def load_item_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Validate the catalog file, load the valid items and set rejected rows aside."""
    return load_items(read_table(spark, root, "catalog_rows"), f"{work_folder(spark, 'load_item_catalog')}/items")


def rejected_catalog_rows(spark: SparkSession, root: str) -> DataFrame:
    """Catalog rows that break the item table's rules, with every broken rule."""
    return catalog.rejected_items(read_table(spark, root, "catalog_rows"))


def renumber_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Valid items with dense new ids from 1, keeping the old ids."""
    return catalog.renumber_items(catalog.valid_items(read_table(spark, root, "catalog_rows")))


def load_or_build_items(spark: SparkSession, catalog_rows: DataFrame, path: str, force: bool = False) -> DataFrame:
    """Reuse the item table at ``path``; otherwise build it from the catalog rows and store it."""
    return load_or_create(spark, path, lambda: catalog.valid_items(catalog_rows), force=force)


def load_or_build_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Build the item table into an empty store, then reuse it on a second call."""
    path = f"{work_folder(spark, 'load_or_build_catalog')}/items"
    rows = read_table(spark, root, "catalog_rows")
    load_or_build_items(spark, rows, path)
    return load_or_build_items(spark, rows, path)


def write_catalog_csv(spark: SparkSession, root: str) -> DataFrame:
    """Write the valid catalog as CSV with a header and read it back."""
    path = f"{work_folder(spark, 'write_catalog_csv')}/items_csv"
    write_items_csv(catalog.valid_items(read_table(spark, root, "catalog_rows")), path)
    return read_items_csv(spark, path)


def export_item_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Unload the item table as JSON lines and read the export back."""
    path = f"{work_folder(spark, 'export_item_catalog')}/items_json"
    export_items_json(catalog.valid_items(read_table(spark, root, "catalog_rows")), path)
    return read_json(spark, path, schemas.ITEMS)


def split_item_dump(spark: SparkSession, root: str) -> DataFrame:
    """One row per item of the separator-less item export."""
    return split_concatenated_json(read_table(spark, root, "item_dump"))


def refresh_items(spark: SparkSession, catalog_rows: DataFrame, path: str) -> DataFrame:
    """Merge a new catalog file into the item table at ``path``, whose next version it becomes, with each item's ``action``."""
    stored = read_version(spark, path)
    new = catalog.valid_items(catalog_rows)
    return write_version(catalog.merge_items(new.limit(0) if stored is None else stored, new), path)


def refresh_item_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Bring the exported item table up to date from the catalog file; items that the file lacks or has wrong are kept."""
    path = f"{work_folder(spark, 'refresh_item_catalog')}/items"
    write_version(split_item_dump(spark, root).select(*catalog.ITEM_COLUMNS), path)
    return refresh_items(spark, read_table(spark, root, "catalog_rows"), path)


def sample_item_ids(spark: SparkSession, root: str) -> DataFrame:
    """A seeded sample of 100 distinct valid item ids in random order."""
    return catalog.sample_item_ids(catalog.valid_items(read_table(spark, root, "catalog_rows")), 100, 7)


# Reference SQL of the jobs above, over the tables by name.
LOAD_ITEM_CATALOG_SQL = f"WITH {VALID_ITEMS} SELECT * FROM valid_items"
LOAD_OR_BUILD_CATALOG_SQL = LOAD_ITEM_CATALOG_SQL
WRITE_CATALOG_CSV_SQL = LOAD_ITEM_CATALOG_SQL
EXPORT_ITEM_CATALOG_SQL = LOAD_ITEM_CATALOG_SQL

REJECTED_CATALOG_ROWS_SQL = """WITH checked AS (
  SELECT item_id, title, description, category,
         list_filter([
           CASE WHEN title IS NULL OR length(rtrim(title)) NOT BETWEEN 1 AND 50 THEN 'title' END,
           CASE WHEN category IS NULL OR length(rtrim(category)) NOT BETWEEN 1 AND 50 THEN 'category' END,
           CASE WHEN count(*) OVER (PARTITION BY item_id) > 1 THEN 'repeated_id' END], lambda x: x IS NOT NULL) AS reasons
  FROM catalog_rows)
SELECT * FROM checked WHERE len(reasons) > 0"""

RENUMBER_CATALOG_SQL = f"""WITH {VALID_ITEMS}
SELECT row_number() OVER (ORDER BY item_id) AS new_id, item_id AS old_id, title, description, category
FROM valid_items"""

# One flat JSON object; RE2 needs no possessive quantifiers to stay linear.
SPLIT_ITEM_DUMP_SQL = """WITH objects AS (
  SELECT file_name, unnest(regexp_extract_all(body, '\\{(?:[^{}"]|"(?:[^"\\\\]|\\\\.)*")*\\}')) AS obj FROM item_dump)
SELECT file_name, CAST(json_extract(obj, '$.item_id') AS BIGINT) AS item_id,
       json_extract_string(obj, '$.title') AS title,
       json_extract_string(obj, '$.description') AS description,
       json_extract_string(obj, '$.category') AS category
FROM objects"""

REFRESH_ITEM_CATALOG_SQL = f"""WITH {VALID_ITEMS},
stored AS (SELECT item_id, rtrim(title) AS title, description, rtrim(category) AS category FROM ({SPLIT_ITEM_DUMP_SQL}))
SELECT item_id, CASE WHEN n.item_id IS NULL THEN s.title ELSE n.title END AS title,
       CASE WHEN n.item_id IS NULL THEN s.description ELSE n.description END AS description,
       CASE WHEN n.item_id IS NULL THEN s.category ELSE n.category END AS category,
       CASE WHEN n.item_id IS NULL THEN 'kept' WHEN s.item_id IS NULL THEN 'inserted'
            WHEN n.title IS DISTINCT FROM s.title OR n.description IS DISTINCT FROM s.description OR n.category IS DISTINCT FROM s.category
            THEN 'updated' ELSE 'unchanged' END AS action
FROM stored s FULL JOIN valid_items n USING (item_id)"""
