"""The churn view: customers left-joined to their five child tables on customer_id.

A customer with k rows in each child has k^5 view rows, so the view is returned in a counted
form: one row per distinct view row with `copies`, its multiplicity. Each child is first reduced
to its distinct view columns per customer with a row count (a partial aggregate), and the
reduced children are joined to the customers; copies is the product of the counts. The joins all
share the key, so the customers side is shuffled once and keeps its partitioning. A product of more
than 38 digits is null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas as S

DEC = "decimal(38,0)"


def _child_columns(table: str) -> list[str]:
    return [c for c, t in S.VIEW_COLUMNS if t == table]


def churn_view_counted(customers: DataFrame, children: dict[str, DataFrame]) -> DataFrame:
    """Distinct view rows with copies. customers: one row per customer_id (stored and new);
    children: table name -> loaded rows."""
    out = customers.select("customer_id", *_child_columns("customers"))
    copies = F.lit(1).cast(DEC)
    for name in S.CHILD_NAMES:
        cols = _child_columns(name)
        reduced = (children[name].where(F.col("customer_id").isNotNull())
                   .groupBy("customer_id", *cols).agg(F.count(F.lit(1)).alias("n_" + name)))
        out = out.join(reduced, "customer_id", "left")
        copies = F.try_multiply(copies, F.coalesce(F.col("n_" + name), F.lit(1)).cast(DEC))
    return out.select(*[c for c, _ in S.VIEW_COLUMNS], copies.cast(DEC).alias("copies"))


def churn_view_rows(customers: DataFrame, children: dict[str, DataFrame]) -> DataFrame:
    """The view itself, row by row (k^5 rows for k rows per child). For small extracts only."""
    out = customers.select("customer_id", *_child_columns("customers"))
    for name in S.CHILD_NAMES:
        out = out.join(children[name].select("customer_id", *_child_columns(name)), "customer_id", "left")
    return out.select(*[c for c, _ in S.VIEW_COLUMNS])


def churned_rows(counted: DataFrame) -> DataFrame:
    """View rows flagged as churned (churn true), copies unchanged."""
    return counted.where(F.col("churn"))


def view_rows_per_customer(customers: DataFrame, counts: DataFrame) -> DataFrame:
    """Per customer, its row count in each child and view_rows = product of max(1, count). counts: customer_id and
    one column per child table."""
    n = {name: F.coalesce(F.col(name), F.lit(0)).cast("bigint") for name in S.CHILD_NAMES}
    product = F.lit(1).cast(DEC)
    for c in n.values():
        product = F.try_multiply(product, F.greatest(c, F.lit(1)).cast(DEC))
    return customers.select("customer_id").join(counts, "customer_id", "left").select(
        "customer_id", *[c.alias(name) for name, c in n.items()], product.cast(DEC).alias("view_rows"))
