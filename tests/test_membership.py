"""The filter for rows whose key may be in another table."""

import pytest

from cinelake.operators.membership import possible_members


@pytest.mark.parametrize("most_bits", [1 << 27, 1 << 15])
def test_no_member_is_missed(spark, most_bits):
    rows = spark.range(20_000).selectExpr("IF(id = 7, NULL, id) AS id", "id % 3 AS possible_id")
    members = rows.where("id % 10 = 3 OR id IS NULL")
    marked = possible_members(rows, members, ["id"], most_bits=most_bits)
    assert marked.columns == ["id", "possible_id", "possible"] and marked.count() == 20_000
    assert marked.where("possible AND (id % 10 = 3 OR id IS NULL)").count() == members.count()
    assert marked.where("possible").count() < (4_000 if most_bits > 1 << 15 else 4_500)


def test_no_members(spark):
    rows = spark.range(5)
    assert possible_members(rows, rows.limit(0), ["id"]).where("possible").count() == 0
