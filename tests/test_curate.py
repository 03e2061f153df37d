"""Order-dependent selection: first-seen dedupe, soft cap, two-key greedy acceptance."""

from hypothesis import given, settings
from hypothesis import strategies as st

from trackprep.operators import curate


def rows_of(spark, pairs):
    data = [(i // 3, i % 3, vid, key) for i, (vid, key) in enumerate(pairs)]
    return spark.createDataFrame(data, "source_rank BIGINT, pos BIGINT, video_id STRING, title_key STRING")


def accepted(df):
    return [(r.video_id, r.title_key) for r in df.orderBy("source_rank", "pos").collect()]


def walk(pairs):
    ids, keys, out = set(), set(), []
    for vid, key in pairs:
        if vid not in ids and key not in keys:
            out.append((vid, key))
            ids.add(vid)
            keys.add(key)
    return out


def test_first_per_key_then_id(spark):
    df = rows_of(spark, [("a", "one"), ("a", "two"), ("b", "two")])
    out = curate.first_per(curate.first_per(df, "title_key"), "video_id")
    assert accepted(out) == [("a", "one")]


def test_greedy_counter_examples(spark):
    assert accepted(curate.greedy_two_key(rows_of(spark, [("a", "one"), ("a", "two"), ("b", "two")]))) == [
        ("a", "one"),
        ("b", "two"),
    ]
    assert accepted(curate.greedy_two_key(rows_of(spark, [("a", "one"), ("b", "one"), ("b", "two")]))) == [
        ("a", "one"),
        ("b", "two"),
    ]


def test_greedy_long_chain(spark):
    pairs = [("v0", "k0")] + [(f"v{i}", f"k{i - 1}") for i in range(1, 6)] + [(f"v{i}", f"k{i}") for i in range(1, 6)]
    assert accepted(curate.greedy_two_key(rows_of(spark, pairs))) == walk(pairs)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from("abcde"), st.sampled_from("uvwxy")), min_size=1, max_size=25))
def test_greedy_matches_sequential_walk(spark, pairs):
    assert accepted(curate.greedy_two_key(rows_of(spark, pairs))) == walk(pairs)


def cap(spark, sizes, target):
    data, n = [], 0
    for rank, size in enumerate(sizes):
        for pos in range(size):
            data.append((rank, pos, f"v{n}"))
            n += 1
    df = spark.createDataFrame(data, "source_rank BIGINT, pos BIGINT, video_id STRING")
    return curate.cap_sources_at_target(df, target).count()


def test_soft_cap(spark):
    assert [cap(spark, [2, 3, 4], t) for t in (2, 3, 5, 6)] == [2, 5, 5, 9]
    assert cap(spark, [2, 3, 4], 100) == 9


def test_limit_per_source_counts_copies_once(spark):
    data = [(0, "channel", p, f"v{p}") for p in (0, 0, 1, 2, 3)] + [(1, "artist_search", p, f"w{p}") for p in range(5)]
    df = spark.createDataFrame(data, "source_rank BIGINT, source_kind STRING, pos BIGINT, video_id STRING")
    out = curate.drop_copies(curate.limit_per_source(df, {"channel": 2, "artist_search": 3}))
    got = sorted((r.source_rank, r.pos) for r in out.collect())
    assert got == [(0, 0), (0, 1), (1, 0), (1, 1), (1, 2)]


def test_greedy_jobs_equal_a_sequential_walk_over_whole_tables(spark, data_root):
    import os

    from trackprep.plans import discovery

    for sf in ("sf0.01", "sf0.1"):
        d = os.path.join(data_root, sf)
        rows = curate.drop_copies(discovery._listings(spark, d))
        cands = discovery._supplement_candidates(rows, discovery.presets.SUPPLEMENT_WORDS).orderBy("source_rank", "pos")
        pairs = [(r.video_id, r.title_key) for r in cands.collect()]
        got = sorted((r.video_id, r.title_key) for r in discovery.greedy_two_key_dedupe(spark, d).collect())
        assert got == sorted(walk(pairs))


@settings(max_examples=12, deadline=None)
@given(st.lists(st.integers(1, 6), min_size=1, max_size=8), st.integers(1, 30))
def test_soft_cap_matches_sequential_sources(spark, sizes, target):
    kept, total = 0, 0
    for size in sizes:
        if total < target:
            kept += size
            total += size
    assert cap(spark, sizes, target) == kept
