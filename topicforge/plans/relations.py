"""References between indexes: which lead nowhere, who reports to whom, and order lines joined with what they name.

A value refers to the document whose ``_id`` is its lower-cased text. Superseded versions neither refer nor
resolve.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicforge.operators.hierarchy import reporting_lines
from topicforge.plans.schemas import order_items
from topicforge.plans.streams import new_folder
from topicforge.plans.workload import Workload
from topicforge.session import saved

# Fields that refer to documents: index, path (through a nested list where it has two parts), target index.
REFERENCES = [
    ("purchase_orders", "customer_id", "customers"),
    ("purchase_orders", "items.product_id", "inventory"),
    ("customers", "purchase_history.order_id", "purchase_orders"),
    ("employees", "manager_id", "employees"),
]


def _referred(path: str) -> Column:
    """The ids that a document refers to by ``path``, each once."""
    value = F.col(path)
    return F.array_distinct(F.transform(value, F.lower) if "." in path else F.array(F.lower(value)))


def dangling_references(w: Workload) -> DataFrame:
    """References that lead to no current document, with the number of documents that hold each.

    Holders are counted before ids are looked up, so an id that very many documents name is one row then.
    """
    indexes = sorted({name for index, _, target in REFERENCES for name in (index, target)})
    documents = []
    for index in indexes:
        own = [(path, target) for name, path, target in REFERENCES if name == index]
        held = [F.struct(F.lit(path).alias("field"), F.lit(target).alias("target_index"), _referred(path).alias("ids")) for path, target in own]
        refers = F.array(*held) if held else F.array().cast("array<struct<field:string,target_index:string,ids:array<string>>>")
        documents.append(w.current(index).select(F.lit(index).alias("index_name"), "_id", refers.alias("refers")))
    documents = saved(reduce(DataFrame.unionByName, documents))
    each = documents.select("index_name", F.explode("refers").alias("r")).select("index_name", "r.field", "r.target_index", F.explode("r.ids").alias("missing_id"))
    counted = each.where("missing_id is not null").groupBy("index_name", "field", "missing_id", "target_index").agg(F.count("*").alias("documents"))
    known = documents.select(F.col("index_name").alias("target_index"), F.col("_id").alias("missing_id"))
    return counted.join(known, ["target_index", "missing_id"], "left_anti").select("index_name", "field", "missing_id", "target_index", "documents")


def employee_reporting_lines(w: Workload) -> DataFrame:
    """Each employee's manager, level, top manager and number of direct and indirect reports."""
    staff = saved(w.current("employees").select(F.col("_id").alias("node"), F.lower("manager_id").alias("named")))
    links = staff.join(staff.select(F.col("node").alias("parent")), F.col("named") == F.col("parent"), "left").select("node", "parent")
    lines = reporting_lines(links)
    return lines.select(F.col("node").alias("_id"), F.col("parent").alias("manager"), "depth", F.col("top").alias("top_id"), F.col("below").alias("reports"))


def build_order_line_index(w: Workload, target: str | None = None) -> DataFrame:
    """Write the lines of current orders with their customer's and product's data as one table, and return it.

    Popular customers and products are spread over tasks by Spark's handling of skewed joins.
    """
    orders = w.current("purchase_orders")
    lines = order_items(orders, "order_date", "status", "customer_id")
    customers = w.current("customers").select(F.col("_id").alias("customer"), "customer_type", "last_name")
    products = w.current("inventory").select(F.col("_id").alias("product"), F.col("name").alias("product_name"), "category")
    joined = lines.join(customers, F.lower("customer_id") == F.col("customer"), "left").join(products, F.lower("product_id") == F.col("product"), "left")
    path = f"{target or new_folder(w, 'order_lines')}/order_lines"
    columns = ["_id", "pos", "order_date", "status", "customer_id", "customer_type", "last_name", "product_id", "product_name", "category"]
    joined.select(*columns, "quantity", "unit_price", "subtotal").write.mode("overwrite").parquet(path)
    return w.spark.read.parquet(path)
