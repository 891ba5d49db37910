import os

import pytest
from stakeflow.sources import fs, store
from stakeflow.sources.tables import STAKES


def write(folder, name, data):
    with open(os.path.join(folder, name), "wb") as f:
        f.write(data)


# Made-up values chosen to break naive CSV handling.
AWKWARD = [
    ("B,1", 'Empresa "Uno"', "Operador", 0.1, "a\nb"),
    ("  B2  ", "trailing\\", "x\ty", 1e-6, ""),
    ("B3", None, "Socio", None, "Canada,Mexico"),
    ("B3", None, "Socio", None, "Canada,Mexico"),
]


def test_a_moved_file_takes_the_place_of_a_file_but_not_of_a_folder(spark, scratch):
    for text in ("first", "second"):
        fs.touch(spark, f"{scratch}/new", text)
        fs.replace(spark, f"{scratch}/new", f"{scratch}/lake/a.csv")
        assert fs.read_small_text(spark, f"{scratch}/lake/a.csv") == text
    assert not fs.exists(spark, f"{scratch}/new")
    fs.touch(spark, f"{scratch}/lake/b.csv/part-0", "rows")
    fs.touch(spark, f"{scratch}/new", "third")
    with pytest.raises(Exception):
        fs.replace(spark, f"{scratch}/new", f"{scratch}/lake/b.csv")
    assert fs.list_names(spark, f"{scratch}/lake/b.csv") == ["part-0"]


def test_overwrite_replaces_rows_and_schema(spark, scratch):
    first = spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string")
    store.save_table(first, scratch, "t")
    second = spark.createDataFrame([(3, "c", True)], "id int, v string, extra boolean")
    store.save_table(second, scratch, "t")
    store.save_table(second, scratch, "t")
    got = store.load_table(spark, scratch, "t")
    assert got.columns == ["id", "v", "extra"] and [tuple(r) for r in got.collect()] == [(3, "c", True)]


def test_listings_take_as_many_calls_for_many_files(spark, scratch, monkeypatch):
    client = spark.sparkContext._gateway._gateway_client
    send, calls = client.send_command, []

    def counted(command, *args, **kwargs):
        # Calls of methods start with c; released objects send commands at any time.
        calls.extend([1] if command.startswith("c\n") else [])
        return send(command, *args, **kwargs)

    def listed(names):
        folder = f"{scratch}/list{len(names)}"
        os.makedirs(folder)
        for name in names:
            open(f"{folder}/{name}", "w").close()
        calls.clear()
        assert fs.list_names(spark, folder) == sorted(names) and not fs.has_folders(spark, folder)
        return len(calls)

    monkeypatch.setattr(client, "send_command", counted)
    listed([])
    assert listed(["Año, 1 %20.csv"]) == listed([f"t {n}.csv" for n in range(30)])
    assert fs.has_folders(spark, scratch)
