import os

import pytest

from stakeflow.operators import quality
from stakeflow.sources import workbook_format
from tests.xlsx_files import awkward_workbook, simple_workbook


@pytest.fixture()
def inbox(spark, scratch):
    workbook_format.register(spark)
    files = {"Año Uno.xlsx": awkward_workbook(), "b c.xlsx": simple_workbook(["a", "b"], [["x", 1.5], [None, 2]]), "notes.txt": b"no workbook", "B.XLSX": b"other suffix"}
    for name, data in files.items():
        with open(os.path.join(scratch, name), "wb") as f:
            f.write(data)
    os.makedirs(os.path.join(scratch, "sub.xlsx"))
    return scratch


def test_empty_folder_and_wrong_options(spark, scratch):
    workbook_format.register(spark)
    assert spark.read.format("workbook").load(scratch).collect() == []
    with pytest.raises(Exception, match="'first' or 'all'"):
        spark.read.format("workbook").option("sheets", "second").load(scratch).collect()


def test_large_files_do_not_share_a_task(spark, inbox):
    mb = 1 << 20
    files = [(100 * mb, "large"), (30 * mb, "medium"), *((mb, f"small{i:02}") for i in range(40))]
    groups = workbook_format.dealt_by_size(files, 32 * mb)
    assert groups[:2] == [["large"], ["medium"]]
    assert [len(g) for g in groups[2:]] == [16, 16, 8]
    assert sorted(p for g in groups for p in g) == sorted(p for _, p in files)
    one_each = spark.read.format("workbook").option("taskBytes", 1).load(inbox)
    assert one_each.rdd.getNumPartitions() == 2


def test_sheet_profile(spark, inbox):
    cells = spark.read.format("workbook").option("sheets", "all").load(inbox)
    assert {tuple(r) for r in quality.workbook_sheet_profile(cells).collect()} == {
        ("Año Uno.xlsx", 0, "Datos", 3, 5, 14, 1, 1),
        ("Año Uno.xlsx", 1, "Notas", 0, 1, 1, 0, 0),
        ("b c.xlsx", 0, "Hoja1", 2, 2, 5, 0, 0),
    }
