"""Written intermediate tables."""

from __future__ import annotations

import os

from censuskit.llm.landing import landed, landed_alone


def folder(df):
    return os.path.dirname(df.inputFiles()[0].removeprefix("file://"))


def test_tables_on_the_way_are_removed_and_others_stay(spark):
    before = landed(spark.range(10), "before")
    made = []

    def build():
        made.append(folder(step := landed(before.where("id > 2"), "step")))
        return step.where("id < 8")

    result = landed_alone(build, "result")
    assert sorted(r.id for r in result.collect()) == [3, 4, 5, 6, 7]
    assert not os.path.exists(made[0]) and os.path.exists(folder(before))
