"""Data-quality reports over all nine source tables, and their scorecard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.quality import (
    DomainRule,
    Reference,
    check_domain,
    check_foreign_key,
    check_not_null,
    check_primary_key,
    check_unique,
    count_row_faults,
)
from starloom.operators.identity import shared_value_groups
from starloom.operators.validity import history_faults, rebuild_history
from starloom.plans.warehouse import Warehouse, publish_if_valid
from starloom.sources.tables import Sources

# Source tables in the order the scorecard lists them.
SOURCE_TABLES = (
    "categories", "products", "companies", "customers", "company_products",
    "b2b_orders", "b2b_order_items", "b2c_orders", "b2c_order_items",
)

# Required (NOT NULL) columns of the source schema.
REQUIRED = {
    "categories": ("category_id", "category_name"),
    "products": ("product_id", "product_name", "product_category"),
    "companies": ("cuit_number",),
    "customers": ("document_id", "full_name", "date_of_birth"),
    "company_products": ("company_cuit", "product_id"),
    "b2b_orders": ("order_id", "company_id"),
    "b2c_orders": ("order_id", "customer_id"),
    "b2b_order_items": ("order_item_id", "order_id", "supplier_id", "product_id"),
    "b2c_order_items": ("order_item_id", "order_id", "company_id", "product_id"),
}

# Primary keys of the source schema.
PRIMARY_KEYS = {
    "categories": ("category_id",),
    "products": ("product_id",),
    "companies": ("cuit_number",),
    "customers": ("document_id",),
    "company_products": ("company_cuit", "product_id"),
    "b2b_orders": ("order_id",),
    "b2c_orders": ("order_id",),
    "b2b_order_items": ("order_item_id",),
    "b2c_order_items": ("order_item_id",),
}

# The nine foreign-key references of the source schema.
REFERENCES = (
    Reference("products", ("product_category",), "categories", ("category_id",)),
    Reference("company_products", ("company_cuit",), "companies", ("cuit_number",)),
    Reference("company_products", ("product_id",), "products", ("product_id",)),
    Reference("b2b_orders", ("company_id",), "companies", ("cuit_number",)),
    Reference("b2b_order_items", ("order_id",), "b2b_orders", ("order_id",)),
    Reference("b2b_order_items", ("supplier_id", "product_id"), "company_products", ("company_cuit", "product_id")),
    Reference("b2c_orders", ("customer_id",), "customers", ("document_id",)),
    Reference("b2c_order_items", ("order_id",), "b2c_orders", ("order_id",)),
    Reference("b2c_order_items", ("company_id", "product_id"), "company_products", ("company_cuit", "product_id")),
)

# Column domains: unsigned 32-bit ids, non-negative totals, declared text lengths.
DOMAINS = {
    "categories": (DomainRule("category_id", "uint32"), DomainRule("category_name", "max_length", 255)),
    "products": (DomainRule("product_id", "uint32"), DomainRule("product_name", "max_length", 255)),
    "companies": (DomainRule("cuit_number", "uint32"), DomainRule("name", "max_length", 255)),
    "customers": (
        DomainRule("document_id", "uint32"),
        DomainRule("full_name", "max_length", 255),
        DomainRule("phone", "max_length", 100),
        DomainRule("email", "max_length", 255),
        DomainRule("address", "max_length", 255),
        DomainRule("country", "max_length", 100),
        DomainRule("region", "max_length", 50),
        DomainRule("city", "max_length", 255),
    ),
    "company_products": (
        DomainRule("company_cuit", "uint32"), DomainRule("product_id", "uint32"),
        DomainRule("uom", "max_length", 100),
    ),
    "b2b_orders": (
        DomainRule("order_id", "uint32"), DomainRule("company_id", "uint32"),
        DomainRule("total_order_value", "non_negative"),
    ),
    "b2c_orders": (
        DomainRule("order_id", "uint32"), DomainRule("customer_id", "uint32"),
        DomainRule("total_order_value", "non_negative"),
    ),
    "b2b_order_items": (
        DomainRule("order_item_id", "uint32"), DomainRule("order_id", "uint32"),
        DomainRule("supplier_id", "uint32"), DomainRule("product_id", "uint32"),
    ),
    "b2c_order_items": (
        DomainRule("order_item_id", "uint32"), DomainRule("order_id", "uint32"),
        DomainRule("company_id", "uint32"), DomainRule("product_id", "uint32"),
    ),
}


def customer_history_faults(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days on which a customer has no version or several, as a guard before a history is published."""
    return history_faults(spark.read.parquet(f"{source_dir}/customer_versions.parquet"), ["document_id"])


def rebuilt_customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer history with gaps, overlaps and extra active versions repaired, published if it has no fault left."""
    versions = spark.read.parquet(f"{source_dir}/customer_versions.parquet")
    warehouse = Warehouse.fresh(spark)
    rebuilt = rebuild_history(versions, ["document_id"], ["phone", "region", "city"])
    if not publish_if_valid(warehouse, "customer_history", rebuilt, history_of=("document_id",)):
        raise RuntimeError("the rebuilt customer history did not pass its checks; the audit log says why")
    return warehouse.store.read("customer_history")


def customer_identity_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers registered more than once, as their shared phones and emails tell, so that people can be counted."""
    return shared_value_groups(Sources(spark, source_dir).customers, "document_id", ["phone", "email"])


# The dimension that each key of a fact table points to.
FACT_REFERENCES = (
    ("fact_b2b_sales", "company_id", "dim_companies"),
    ("fact_b2b_sales", "product_id", "dim_company_products"),
    ("fact_b2c_sales", "customer_id", "dim_customers"),
    ("fact_b2c_sales", "product_id", "dim_company_products"),
)


def fact_orphan_rows(facts: dict[str, DataFrame], dims: dict[str, DataFrame]) -> DataFrame:
    """Fact rows whose surrogate key is no ``row_key`` of the dimension, one row for each broken reference."""
    return _union([
        facts[table].where(F.col(column).isNotNull())
        .join(dims[dim].select(F.col("row_key").alias(column)), column, "left_anti")
        .select(F.lit(f"{table}.{column}").alias("reference"), "order_item_id", F.col(column).alias("missing_key"))
        for table, column, dim in FACT_REFERENCES
    ])


def _first_column(src: Sources, table: str) -> str:
    return src.table(table).columns[0]


def _row_id_cols(table: str, first: str) -> tuple[str, ...]:
    return PRIMARY_KEYS[table] if len(PRIMARY_KEYS[table]) > 1 else (first,)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dq_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return _union([
        check_not_null(src.table(t), t, REQUIRED[t], _row_id_cols(t, _first_column(src, t)))
        for t in SOURCE_TABLES
    ])


def dq_duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return _union([check_primary_key(src.table(t), t, PRIMARY_KEYS[t]) for t in SOURCE_TABLES])


def dq_duplicate_contacts(spark: SparkSession, source_dir: str) -> DataFrame:
    customers = Sources(spark, source_dir).customers
    return check_unique(customers, "phone").unionByName(check_unique(customers, "email"))


def dq_orphan_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return _union([
        check_foreign_key(src.table(r.child), src.table(r.parent), r, _first_column(src, r.child))
        for r in REFERENCES
    ])


def dq_domain_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return _union([
        check_domain(src.table(t), t, DOMAINS[t], _first_column(src, t)) for t in SOURCE_TABLES
    ])


def data_quality_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Violations per (table, check) for every source table; zero rows included."""
    src = Sources(spark, source_dir)
    counts = _union([
        _union([count_row_faults(src.table(t), t, REQUIRED[t], DOMAINS[t]) for t in SOURCE_TABLES])
        .withColumnRenamed("violations", "v"),
        dq_duplicate_keys(spark, source_dir).groupBy("table_name").agg(F.sum("occurrences").alias("v"))
        .withColumn("check_name", F.lit("primary_key")),
        dq_duplicate_contacts(spark, source_dir).agg(F.count(F.lit(1)).alias("v"))
        .withColumn("table_name", F.lit("customers")).withColumn("check_name", F.lit("unique_contact")),
        dq_orphan_rows(spark, source_dir).groupBy(F.split("reference", r"\.")[0].alias("table_name"))
        .agg(F.count(F.lit(1)).alias("v")).withColumn("check_name", F.lit("foreign_key")),
    ])
    checks = []
    children = {r.child for r in REFERENCES}
    for t in SOURCE_TABLES:
        checks += [(t, "not_null"), (t, "primary_key")]
        if t == "customers":
            checks.append((t, "unique_contact"))
        if t in children:
            checks.append((t, "foreign_key"))
        checks.append((t, "domain"))
    grid = spark.createDataFrame(checks, "table_name string, check_name string")
    j = grid.join(F.broadcast(counts), ["table_name", "check_name"], "left")
    v = F.coalesce(F.col("v"), F.lit(0)).cast("bigint")
    return j.select("table_name", "check_name", v.alias("violations"), (v == 0).alias("passed"))


# -- DuckDB SQL stating what the checks return ----------------------------------
NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    + ("CAST(" + " || '|' || ".join(f"CAST({k} AS VARCHAR)" for k in PRIMARY_KEYS[t]) + " AS VARCHAR)"
       if len(PRIMARY_KEYS[t]) > 1 else f"CAST({PRIMARY_KEYS[t][0]} AS VARCHAR)")
    + f" AS row_id FROM {t} WHERE {c} IS NULL"
    for t in SOURCE_TABLES for c in REQUIRED[t]
)

DUPLICATE_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, key_value, COUNT(*) AS occurrences FROM ("
    f"SELECT " + " || '|' || ".join(f"CAST({k} AS VARCHAR)" for k in PRIMARY_KEYS[t]) + f" AS key_value FROM {t}"
    f") GROUP BY key_value HAVING key_value IS NULL OR COUNT(*) > 1"
    for t in SOURCE_TABLES
)

ORPHAN_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{r.name}' AS reference, CAST(c.{PRIMARY_KEYS[r.child][0]} AS VARCHAR) AS row_id, "
    + " || '|' || ".join(f"CAST(c.{k} AS VARCHAR)" for k in r.child_cols)
    + f" AS missing_value FROM {r.child} c WHERE "
    + " AND ".join(f"c.{k} IS NOT NULL" for k in r.child_cols)
    + f" AND NOT EXISTS (SELECT 1 FROM {r.parent} p WHERE "
    + " AND ".join(f"p.{pk} = c.{ck}" for pk, ck in zip(r.parent_cols, r.child_cols)) + ")"
    for r in REFERENCES
)

DOMAIN_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{r.column}' AS column_name, CAST({PRIMARY_KEYS[t][0]} AS VARCHAR) AS row_id, "
    f"CAST({r.column} AS VARCHAR) AS value FROM {t} WHERE "
    + (f"({r.column} < 0 OR {r.column} >= 4294967296)" if r.kind == "uint32"
       else f"{r.column} < 0" if r.kind == "non_negative" else f"length({r.column}) > {r.limit}")
    for t in SOURCE_TABLES for r in DOMAINS[t]
)


CUSTOMER_HISTORY_FAULTS_SQL = """
WITH v AS (SELECT document_id, start_date AS a, end_date AS b FROM customer_versions WHERE end_date > start_date),
edges AS (
  SELECT document_id, a AS day FROM v UNION SELECT document_id, b FROM v
  UNION SELECT document_id, DATE '1900-01-01' FROM customer_versions
  UNION SELECT document_id, DATE '9999-12-31' FROM customer_versions
), pieces AS (
  SELECT document_id, day AS a, LEAD(day) OVER (PARTITION BY document_id ORDER BY day) AS b FROM edges
), counted AS (
  SELECT p.document_id, p.a, p.b, COUNT(v.a) AS n
  FROM pieces p LEFT JOIN v ON v.document_id = p.document_id AND v.a <= p.a AND v.b >= p.b
  WHERE p.b IS NOT NULL GROUP BY ALL
), faults AS (
  SELECT document_id, a, b, CASE WHEN n = 0 THEN 'gap' ELSE 'overlap' END AS issue FROM counted
  WHERE n >= 2 OR (n = 0 AND a >= DATE '1900-01-01' AND b <= DATE '9999-12-31')
), started AS (
  SELECT *, CASE WHEN LAG(b) OVER (PARTITION BY document_id, issue ORDER BY a) = a THEN 0 ELSE 1 END AS fresh FROM faults
), runs AS (
  SELECT *, SUM(fresh) OVER (PARTITION BY document_id, issue ORDER BY a) AS run FROM started
)
SELECT document_id, issue, MIN(a) AS from_date, MAX(b) AS to_date FROM runs GROUP BY document_id, issue, run
"""

REBUILT_CUSTOMER_HISTORY_SQL = """
WITH daily AS (
  SELECT DISTINCT ON (document_id, CAST(created_at AS DATE)) *, CAST(created_at AS DATE) AS day FROM customer_versions
  ORDER BY document_id, CAST(created_at AS DATE), created_at DESC, row_key DESC
), compared AS (
  SELECT *, LAG(row_key) OVER w IS NULL OR phone IS DISTINCT FROM LAG(phone) OVER w
            OR region IS DISTINCT FROM LAG(region) OVER w OR city IS DISTINCT FROM LAG(city) OVER w AS changed
  FROM daily WINDOW w AS (PARTITION BY document_id ORDER BY day)
)
SELECT row_key, document_id, phone, region, city,
       CASE WHEN LAG(day) OVER w IS NULL THEN LEAST(day, DATE '1900-01-01') ELSE day END AS start_date,
       COALESCE(LEAD(day) OVER w, DATE '9999-12-31') AS end_date,
       CAST(LEAD(day) OVER w IS NULL AS TINYINT) AS is_active, created_at
FROM compared WHERE changed WINDOW w AS (PARTITION BY document_id ORDER BY day)
"""
