"""The stored rows behind failed tests add up to what the tests count."""

import os
from dataclasses import replace

from pyspark.sql import functions as F

from pricelens import tasks
from pricelens.plans import quality as qa


def test_failing_rows_add_up(spark, data_root):
    silver, star = tasks._silver_and_star(spark, os.path.join(data_root, "sf0.001"))
    # Made-up faults: a repeated seller, an orphaned and an empty key, a negative price.
    first = star.dim_seller.limit(1)
    broken = star.fact_product.limit(1).withColumns({"seller_sk": F.lit("nobody"), "product_sk": F.lit(None).cast("string"), "product_current_price": F.lit(-1.0)})
    star = replace(star, dim_seller=star.dim_seller.union(first),
                   fact_product=star.fact_product.union(broken))
    found = qa.failing_rows(silver, star)
    sums = {(r.table_name, r.test_name, r.column_name): r.n for r in found.groupBy("table_name", "test_name", "column_name").agg(F.sum("failing_rows").alias("n")).collect()}

    tables = qa.checked_tables(silver, star)
    counts = {"not_null": qa.not_null_counts, "accepted_values": qa.accepted_value_counts, "boolean_values": qa.boolean_value_counts, "ranges": qa.range_counts,
              "nonempty_strings": qa.non_empty_counts, "nonnegative_values": qa.non_negative_counts, "url_format": qa.url_format_counts}
    expected = {(r.table_name, test, r.column_name): r.violations for test, count in counts.items() for r in count(tables).where("violations > 0").collect()}
    expected |= {("fact_product", "relationships", r.column_name): r.orphans + r.null_keys for r in qa.relationship_counts(star).collect() if r.orphans + r.null_keys}
    assert {k: n for k, n in sums.items() if k[1] != "unique_keys"} == expected
    assert expected[("fact_product", "relationships", "seller_sk")] == 1 and expected[("fact_product", "nonnegative_values", "product_current_price")] == 1
    assert sums[("dim_seller", "unique_keys", "seller_sk")] == 2 == sums[("dim_seller", "unique_keys", "product_seller")]
    assert found.groupBy("table_name", "test_name", "column_name", "row_key").count().where("count > 1").isEmpty()
