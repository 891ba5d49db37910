"""Nearest keys, similar names, romanised names and share shifts on made-up rows."""

import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from stakeflow.functions.text import clean_name, clean_text
from stakeflow.operators import marts, reports
from tests import golden


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_greek_and_cyrillic_names(spark):
    names = {
        "Faro Щецин Шахты": "Faro Shchetsin Shakhty", "Южная Жемчужина": "Iuzhnaia Zhemchuzhina", "Θεσσαλία Ψυχή": "Thessalia Psukhe",
        "Φως Ξένιος": "Phos Xenios", "Київ ЩЮЯ": "Kiiv ShchIuIa", "ΆΏΐ ἀῷ": "AOi ao", "Cañón ß": "Canon ss", "石油": "",
    }
    df = spark.createDataFrame([(n,) for n in names], "name string").select("name", clean_text("name").alias("text"))
    got = {r.name: r.text for r in df.collect()}
    assert got == names
    assert df.where(clean_text("text") != F.col("text")).count() == 0
    assert df.where("name like 'Faro%'").select(clean_name("name")).first()[0] == "faro_shchetsin_shakhty"


def test_contributions_add_up_to_the_shift(spark):
    stakes = spark.createDataFrame(golden.STAKES, golden.STAKES_SCHEMA)
    later = [(d.replace(year=2024), b, c, o and o * (i + 2), g) for i, (d, b, c, o, g) in enumerate(golden.RESERVES) if d and d.year == 2016]
    extra = [(later[0][0], "B8", "2P", 40.0, 3.0), (later[0][0].replace(year=2016), "B8", "2P", 10.0, 3.0), (later[0][0], None, "2P", 5.0, None)]
    reserves = spark.createDataFrame([*golden.RESERVES, *later, *extra], golden.RESERVES_SCHEMA)
    by_block = {r.bloque: (r.oil_pts, r.gas_pts) for r in reports.reserve_share_shift_by_block(reserves, stakes).collect()}
    shift = reports.reserve_share_shift(marts.reserves_by_participation(reserves, stakes)).where("operator_class = 'Private company'").first()
    assert round(sum(oil for oil, _ in by_block.values()), 1) == shift.oil_shift_pts != 0
    assert round(sum(gas for _, gas in by_block.values()), 1) == shift.gas_shift_pts
    assert by_block["B8"][1] == 0 and None in by_block
    none = reports.reserve_share_shift_by_block(reserves, stakes, "2016", "1990")
    assert {(r.oil_pts, r.gas_pts) for r in none.collect()} == {(None, None)}
