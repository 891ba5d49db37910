import os
import time
from stakeflow.sources import store
from stakeflow.sources.tables import INVESTMENTS, RESERVES


def test_a_stream_keeps_few_versions(spark, scratch):
    table = f"{scratch}/table"
    store.overwrite_table(spark.range(1), table)
    for n in range(2, 8):
        store.overwrite_table(spark.range(n), table, keep=2)
    assert store.read_table(spark, table).count() == 7
    # The version written without a limit stays.
    assert len([n for n in os.listdir(table) if n.startswith(store.VERSION_PREFIX)]) == 3
