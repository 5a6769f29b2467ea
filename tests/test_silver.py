"""What the silver plan works out."""

from pricelens.plans.silver import listing_batch_load
from pricelens.sources.tables import Inputs


def test_unread_columns_are_not_worked_out(spark, small, capsys):
    shown = spark.conf.get("spark.sql.debug.maxToStringFields")
    spark.conf.set("spark.sql.debug.maxToStringFields", 1000)
    try:
        silver = listing_batch_load(Inputs.load(spark, small))
        silver.select("product_measuring_unit").explain()
        assert "kilogram" in capsys.readouterr().out
        silver.select("feed", "date").explain()
        assert "kilogram" not in capsys.readouterr().out
    finally:
        spark.conf.set("spark.sql.debug.maxToStringFields", shown)
