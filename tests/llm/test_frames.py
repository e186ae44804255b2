"""Stored tables: those of a finished step don't stay on disk."""

import os

from salesframe.llm.frames import settled, stored


def files_of(df):
    return [f.removeprefix("file://") for f in df.inputFiles()]


def test_only_the_settled_table_and_earlier_ones_stay(spark):
    earlier, passing = stored(spark.range(5), "earlier"), []

    def noted(df):
        passing.extend(files_of(df))
        return df

    def make():
        inner = noted(settled(lambda: noted(stored(earlier.where("id > 1"), "first")), "inner"))
        return inner.where("id > 2")

    before = files_of(earlier)
    kept = settled(make, "kept")
    assert sorted(r.id for r in kept.collect()) == [3, 4]
    assert all(map(os.path.exists, before + files_of(kept)))
    assert passing and not any(map(os.path.exists, passing))
