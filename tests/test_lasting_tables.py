"""Lasting tables: replaced as a whole, extended once per piece of work."""

from pricelens.sources.lasting import LastingTable


def ids(table):
    return sorted(row.id for row in table.read("id long").collect())


def test_replace_and_append(spark, tmp_path):
    table = LastingTable(spark, str(tmp_path / "table"))
    assert ids(table) == []
    table.store(spark.range(3), replace=True)
    table.store(spark.range(3, 5), key="week 1")
    before = table.read("id long")
    table.store(spark.range(3, 5), key="week 1")
    assert ids(table) == [0, 1, 2, 3, 4]
    table.store(spark.range(7, 8), replace=True)
    assert ids(table) == [7] and table.part_of("week 1") is None
    assert before.count() == 5


def test_unpublished_part_does_not_count(spark, tmp_path):
    table = LastingTable(spark, str(tmp_path / "table"))
    table.store(spark.range(2))
    spark.range(9).write.parquet(table.new_part())
    assert ids(table) == [0, 1]
