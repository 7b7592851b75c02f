"""Operators against literal expectations and brute-force models."""

import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from recordflow.functions.text import signed_parity
from recordflow.operators.aggregates import count_min_estimates, latest_by_key
from recordflow.operators.offsets import committed_positions, consumer_lag, records_after_commits
from recordflow.operators.ordered import neighbour_in_key, running_count, with_sequence
from recordflow.operators.state import state_as_of, state_history, upsert
from recordflow.operators.transforms import branch, flat_map_values, map_values, peek, route


def hot_key_rows(n=3000, seed=7):
    """Rows where one key holds about a third of all rows, with odd keys mixed in."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        r = rnd.random()
        key = "hot" if r < 0.34 else ("" if r < 0.36 else f"k{rnd.randint(0, 40)}")
        rows.append((key, i % 4, 1000 + i // 4, f"v{i}"))
    return rows


def test_running_count_matches_brute_force(spark):
    rows = hot_key_rows()
    df = spark.createDataFrame(rows, "key string, partition_id int, log_offset bigint, value string")
    out = running_count(df, "key", ("log_offset", "partition_id"), slices=7).collect()
    seen = Counter()
    want = {}
    for key, p, o, _ in sorted(rows, key=lambda r: (r[2], r[1])):
        seen[key] += 1
        want[(p, o)] = seen[key]
    assert len(out) == len(rows)
    assert all(want[(r.partition_id, r.log_offset)] == r["count"] for r in out)


def test_running_count_with_base(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3)], "key string, log_offset bigint")
    base = spark.createDataFrame([("a", 10)], "key string, base bigint")
    out = {r.log_offset: r["count"] for r in running_count(df, "key", ("log_offset",), base=base).collect()}
    assert out == {1: 11, 2: 12, 3: 1}


def test_neighbours_match_brute_force(spark):
    rows = hot_key_rows(2000, seed=3)
    df = spark.createDataFrame(rows, "key string, partition_id int, log_offset bigint, value string")
    by_key = defaultdict(list)
    for key, p, o, v in sorted(rows, key=lambda r: (r[2], r[1])):
        by_key[key].append((p, o, v))
    nxt, prev = {}, {}
    for items in by_key.values():
        for i, (p, o, v) in enumerate(items):
            nxt[(p, o)] = items[i + 1][2] if i + 1 < len(items) else None
            prev[(p, o)] = items[i - 1][2] if i > 0 else None
    order = ("log_offset", "partition_id")
    got_next = neighbour_in_key(df, "key", order, ["value"], "next", slices=5).collect()
    got_prev = neighbour_in_key(df, "key", order, ["value"], "previous", slices=5).collect()
    assert len(got_next) == len(got_prev) == len(rows)
    assert all(nxt[(r.partition_id, r.log_offset)] == r.next_value for r in got_next)
    assert all(prev[(r.partition_id, r.log_offset)] == r.prev_value for r in got_prev)


def test_with_sequence_is_a_dense_global_order(spark):
    rows = [(p, o) for o in range(500) for p in range(3) if (o * 7 + p) % 5]
    random.Random(1).shuffle(rows)
    df = spark.createDataFrame(rows, "partition_id int, log_offset bigint")
    out = with_sequence(df, ("log_offset", "partition_id"), "seq", slices=6).collect()
    want = {k: i for i, k in enumerate(sorted(rows, key=lambda r: (r[1], r[0])))}
    assert sorted(r.seq for r in out) == list(range(len(rows)))
    assert all(want[(r.partition_id, r.log_offset)] == r.seq for r in out)


LATEST = [(0, "a", "one"), (1, "b", "two"), (2, "a", "three"), (3, None, "lost"),
          (4, "a", "three"), (5, "b", "Four")]


def test_latest_value_fixture_and_shuffle_invariance(spark):
    rows = [(0, o, k, v) for o, k, v in LATEST]
    for seed in range(3):
        random.Random(seed).shuffle(rows)
        df = spark.createDataFrame(rows, "partition_id int, log_offset bigint, key string, value string")
        got = {r.key: r.value for r in latest_by_key(map_values(df, F.upper)).collect()}
        assert got == {"a": "THREE", "b": "FOUR"}


def test_history_and_as_of(spark):
    rows = [(0, o, k, v.upper()) for o, k, v in LATEST if k is not None]
    df = spark.createDataFrame(rows, "partition_id int, log_offset bigint, key string, value string")
    hist = {r.valid_from_offset: r.valid_to_offset for r in state_history(df).collect()}
    assert hist == {0: 2, 1: 5, 2: 4, 4: None, 5: None}
    assert {r.key: r.value for r in state_as_of(df, 2).collect()} == {"a": "THREE", "b": "TWO"}
    assert {r.key: r.value for r in state_as_of(df, 0).collect()} == {"a": "ONE"}


def test_upsert_restored_table_precedes_updates(spark):
    table = spark.createDataFrame([("a", "OLD", 0, 999), ("c", "KEEP", 1, 5)],
                                  "key string, value string, partition_id int, log_offset bigint")
    updates = spark.createDataFrame([("a", "NEW", 0, 10), ("b", "B", 1, 3)],
                                    "key string, value string, partition_id int, log_offset bigint")
    got = {r.key: (r.value, r.log_offset) for r in upsert(table, updates).collect()}
    assert got == {"a": ("NEW", 10), "b": ("B", 3), "c": ("KEEP", 5)}


def test_branch_first_match_and_route(spark):
    df = spark.createDataFrame([(k, "MiXed") for k in [20, 5, 0, -4, None]], "key int, value string")
    key = F.col("key")
    got = {r.key: r.branch for r in branch(df, [("big", key > 10), ("positive", key > 0)]).collect()}
    assert got == {20: "big", 5: "positive"}
    keys = [0, 2, -2, -2147483648, 1, 2147483647, -1, -3, None]
    df = spark.createDataFrame([(k, "MiXed") for k in keys], "key int, value string")
    p = signed_parity("key")
    routed = route(df, [("even", p == 0), ("odd", p == 1)],
                   {"even": (F.upper, "ints.even"), "odd": (F.lower, "ints.odd")}).collect()
    got = {r.key: (r.topic, r.value) for r in routed}
    assert got == {0: ("ints.even", "MIXED"), 2: ("ints.even", "MIXED"), -2: ("ints.even", "MIXED"),
                   -2147483648: ("ints.even", "MIXED"), None: ("ints.even", "MIXED"),
                   1: ("ints.odd", "mixed"), 2147483647: ("ints.odd", "mixed")}


def test_flat_map_keeps_order_and_parent_columns(spark):
    df = spark.createDataFrame([("k", "x y z"), ("j", None)], "key string, value string")
    out = flat_map_values(df, lambda v: F.split(v, " ")).collect()
    assert [(r.key, r.pos, r.value) for r in out] == [("k", 0, "x"), ("k", 1, "y"), ("k", 2, "z")]


def test_peek_counts_without_changing_rows(spark):
    from pyspark.sql import Observation
    df = spark.createDataFrame([(1,), (2,), (3,)], "key int")
    obs = Observation("seen")
    assert peek(df, obs, F.count(F.lit(1)).alias("n")).count() == 3
    assert obs.get["n"] == 3


def test_count_min_bounds(spark):
    rnd = random.Random(5)
    words = [("w%d" % min(int(rnd.paretovariate(1.2)), 3000),) for _ in range(20000)]
    df = spark.createDataFrame(words, "word string")
    exact = Counter(w for (w,) in words)
    est = {r.word: r.estimate for r in count_min_estimates(df, "word", eps=0.001, delta=0.001).collect()}
    assert set(est) == set(exact)
    assert all(est[w] >= exact[w] for w in exact)
    within = sum(est[w] <= exact[w] + 0.001 * len(words) for w in exact)
    assert within >= 0.99 * len(exact)


def commits_df(spark):
    # Made-up commit log: a rewind, a tie in time, a repeated commit, a partition without commits.
    rows = [("app", "t", 0, 10, "2026-11-01 00:00:00"), ("app", "t", 0, 20, "2026-11-02 00:00:00"),
            ("app", "t", 0, 15, "2026-11-03 00:00:00"), ("app", "t", 0, 15, "2026-11-03 00:00:00"),
            ("app", "t", 1, 5, "2026-11-01 00:00:00"), ("app", "t", 1, 7, "2026-11-01 00:00:00"),
            ("other", "t", 0, 12, "2026-11-01 00:00:00")]
    return spark.createDataFrame(rows, "app_id string, topic string, partition_id int, "
                                       "committed_offset bigint, ts string").select(
        "app_id", "topic", "partition_id", "committed_offset",
        F.to_timestamp("ts").alias("committed_at"))


def test_committed_positions(spark):
    got = {(r.app_id, r.partition_id): (r.restart_offset, r.commits)
           for r in committed_positions(commits_df(spark)).collect()}
    assert got == {("app", 0): (15, 3), ("app", 1): (7, 2), ("other", 0): (12, 1)}


def test_unread_and_lag(spark):
    recs = [("t", p, o) for p in range(3) for o in range(3, 25, 2)] + [("t", 0, 17)]
    df = spark.createDataFrame(recs, "topic string, partition_id int, log_offset bigint")
    after = records_after_commits(df, commits_df(spark), "app").collect()
    want = {(p, o) for _, p, o in recs if (p == 0 and o >= 15) or (p == 1 and o >= 7) or p == 2}
    assert {(r.partition_id, r.log_offset) for r in after} == want
    lag = {(r.app_id, r.partition_id): (r.end_offset, r.restart_offset, r.unread)
           for r in consumer_lag(df, commits_df(spark)).collect()}
    offs = {p: sorted({o for _, q, o in recs if q == p}) for p in range(3)}
    for (app, p), (end, restart, unread) in lag.items():
        assert end == max(offs[p])
        assert unread == sum(o >= restart for o in offs[p])
    assert lag[("app", 0)][1] == 15 and lag[("app", 2)][1] == 3 and lag[("other", 1)][1] == 3
    assert len(lag) == 6


def test_running_sum_with_stride_slices(spark):
    rnd = random.Random(11)
    rows = [(w, b, rnd.randint(1, 5)) for b in range(300) for w in ("hot", "a", "b") if rnd.random() < 0.8 or w == "hot"]
    df = spark.createDataFrame(rows, "word string, batch_id bigint, n bigint")
    from recordflow.operators.ordered import running_sum
    out = running_sum(df, "word", ("batch_id",), "n", "total", slice_expr=F.floor(F.col("batch_id") / 7)).collect()
    acc, want = Counter(), {}
    for w, b, n in sorted(rows, key=lambda r: r[1]):
        acc[w] += n
        want[(w, b)] = acc[w]
    assert len(out) == len(rows) and all(want[(r.word, r.batch_id)] == r.total for r in out)


def test_running_max_before_matches_brute_force(spark):
    from recordflow.operators.ordered import running_max_before
    rows = hot_key_rows(2000, seed=9)
    rnd = random.Random(2)
    data = [(k, p, o, rnd.randint(0, 500)) for k, p, o, _ in rows]
    df = spark.createDataFrame(data, "key string, partition_id int, log_offset bigint, t int")
    out = running_max_before(df, "key", ("log_offset", "partition_id"), "t", "seen", slices=6).collect()
    best, want = {}, {}
    for k, p, o, t in sorted(data, key=lambda r: (r[2], r[1])):
        want[(p, o)] = best.get(k)
        best[k] = max(best.get(k, t), t)
    assert len(out) == len(data) and all(want[(r.partition_id, r.log_offset)] == r.seen for r in out)


def test_top_k_two_levels_matches_sort(spark):
    from recordflow.operators.aggregates import top_k
    rnd = random.Random(4)
    rows = [("t1" if i % 3 else "t2", f"k{i}" if i % 17 else None, rnd.randint(0, 20)) for i in range(600)]
    df = spark.createDataFrame(rows, "topic string, key string, records bigint")
    order = [F.col("records").desc(), F.col("key").asc_nulls_first()]
    got = {(r.topic, r.rank): (r.key, r.records) for r in top_k(df, ["topic"], order, 5, buckets=8).collect()}
    for topic in ("t1", "t2"):
        mine = sorted([r for r in rows if r[0] == topic],
                      key=lambda r: (-r[2], r[1] is not None, r[1] or ""))[:5]
        assert [got[(topic, i + 1)] for i in range(5)] == [(k, n) for _, k, n in mine]


def test_ordered_operators_drop_copies_in_their_shuffle(spark):
    rows = hot_key_rows(1500, seed=13)
    copies = rows + rows[::7]  # every seventh row exported twice
    random.Random(3).shuffle(copies)
    schema = "key string, partition_id int, log_offset bigint, value string"
    df = spark.createDataFrame(copies, schema)
    clean = spark.createDataFrame(rows, schema)
    order = ("log_offset", "partition_id")
    got = running_count(df, "key", order, slices=5, drop_copies=True).collect()
    want = running_count(clean, "key", order, slices=5).collect()
    assert sorted(got) == sorted(want)
    got = neighbour_in_key(df, "key", order, ["value"], "previous", slices=5, drop_copies=True).collect()
    want = neighbour_in_key(clean, "key", order, ["value"], "previous", slices=5).collect()
    assert sorted(got) == sorted(want)
    seq = with_sequence(df.select("partition_id", "log_offset"), order, "seq", slices=5, drop_copies=True)
    assert sorted(r.seq for r in seq.collect()) == list(range(len(rows)))


def test_only_later_positions_overwrite(spark):
    from recordflow.streaming.jobs import TABLE_SCHEMA, later_writes
    table = spark.createDataFrame([("a", "OLD", 0, 10), ("b", "KEEP", 1, 50), ("c", "C", 0, 1)], TABLE_SCHEMA)
    updates = spark.createDataFrame([("a", "NEW", 0, 12), ("b", "EARLIER", 0, 40), ("d", "D", 2, 3), ("c", "TIE", 1, 1)], TABLE_SCHEMA)
    assert sorted(r.value for r in later_writes(updates, table).collect()) == ["D", "NEW", "TIE"]


def test_an_app_that_never_committed_reads_all_of_its_topic(spark):
    df = spark.createDataFrame([("t", 0, o) for o in (3, 4, 4)], "topic string, partition_id int, log_offset bigint")
    new = records_after_commits(df, commits_df(spark), "new-app", committed_topics_only=False)
    assert sorted(r.log_offset for r in new.collect()) == [3, 4]
    assert records_after_commits(df, commits_df(spark), "new-app").count() == 0


def test_slices_count_the_cut_points_at_or_below(spark):
    from recordflow.operators.ordered import SLICE, with_slice
    cuts = list(range(0, 60_000, 3))
    df = spark.createDataFrame([(v,) for v in (None, -1, 0, 2, 3, 59_996, 59_997, 10 ** 12)], "at long")
    assert [r[SLICE] for r in with_slice(df, "at", cuts).collect()] == [0, 0, 1, 1, 2, 19_999, 20_000, 20_000]
