"""Where jobs write: fresh folders under the session's checkpoint folder."""

from __future__ import annotations

import os

from tabwise.runtime import checkpoint_root, fresh_folder, passing_tables, stored


def test_fresh_folders_live_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    a, b = fresh_folder(spark, "x"), fresh_folder(spark, "x")
    assert a != b
    assert a.startswith(root) and b.startswith(root)


def test_passing_tables_last_until_their_block_ends(spark):
    def folder(table):
        return os.path.dirname(table.inputFiles()[0].removeprefix("file://"))

    with passing_tables(spark) as store:
        passing, lasting = store(spark.range(3), "x"), stored(spark.range(4), "x")
        assert passing.count() == 3
        folders = [folder(passing), folder(lasting)]
        assert all(map(os.path.exists, folders))
    assert [os.path.exists(x) for x in folders] == [False, True]
    assert lasting.count() == 4
