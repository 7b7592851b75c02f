"""Keyed tables in versions: every version whole, retries, and writes that follow the changes."""

import os
from random import Random

import pytest

from recordflow.sources.keyed_tables import commit_of, read_before, read_version, write_changes

SCHEMA = "key string, n bigint"


def held(df):
    rows = df.collect()
    assert len({r.key for r in rows}) == len(rows)
    return {r.key: r.n for r in rows}


def test_every_version_stays_whole(spark, tmp_path):
    root, draw, table, versions, written = str(tmp_path / "t"), Random(3), {}, [], 0
    changes = [{f"k{i}": i for i in range(200)}] + [{f"k{draw.randrange(300)}": 1000 * v for _ in range(v % 4)} for v in range(1, 12)]
    for version, change in enumerate(changes):
        write_changes(spark.createDataFrame(list(change.items()), SCHEMA), root, version, ["key"])
        table = table | change
        versions.append(table)
    for version, expected in enumerate(versions):
        assert held(read_version(spark, root, SCHEMA, ["key"], version)) == expected
    assert held(read_version(spark, root, SCHEMA, ["key"])) == table
    # The large first piece was never written again.
    _, pieces = commit_of(spark, root)
    assert pieces[0][1] == 200 and pieces[0][0].startswith("version=0-") and len(pieces) <= 5
    only = spark.createDataFrame([("k1",), ("none",)], "key string")
    assert held(read_before(spark, root, SCHEMA, ["key"], len(changes), only)) == {"k1": table["k1"]}


def test_a_repeated_version_replaces_the_first_attempt(spark, tmp_path):
    root = str(tmp_path / "t")
    write_changes(spark.createDataFrame([("a", 1)], SCHEMA), root, 0, ["key"])
    write_changes(spark.createDataFrame([("b", 2)], SCHEMA), root, 1, ["key"])
    write_changes(spark.createDataFrame([("c", 3)], SCHEMA), root, 1, ["key"])
    assert held(read_version(spark, root, SCHEMA, ["key"])) == {"a": 1, "c": 3}


def test_lost_state_is_not_taken_for_empty(spark, tmp_path):
    root = str(tmp_path / "t")
    assert held(read_version(spark, root, SCHEMA, ["key"])) == held(read_before(spark, root, SCHEMA, ["key"], 0)) == {}
    with pytest.raises(RuntimeError):
        write_changes(spark.createDataFrame([("a", 1)], SCHEMA), root, 1, ["key"])
    assert not os.path.exists(f"{root}/commits")
