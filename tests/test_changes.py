"""Applying the change feed equals a sequential replay, in batch and as a stream."""

import duckdb
from pyspark.sql import functions as F

from lodlens.operators import changes as CH
from lodlens.operators.structure import TRIPLE_KEY, normalized
from lodlens.plans import jobs
from lodlens.session import scratch_path
from lodlens.streaming.feeds import hourly_counts

from .conftest import data_dir


def _replay(spark, folder):
    """Brute force: apply every usable change one by one in seq order per dump."""
    base = normalized(spark.read.parquet(f"{folder}/triples.parquet")).distinct().collect()
    state = {tuple(r) for r in base}
    ch = spark.read.parquet(f"{folder}/changesets.parquet")
    parsed = CH.parse_changes(CH.first_deliveries(ch)).where(F.col("usable"))
    for r in sorted(parsed.select(*TRIPLE_KEY, "seq", "op_norm").collect(), key=lambda r: (r.dump_id, r.seq)):
        key = tuple(r[c] for c in TRIPLE_KEY)
        if r.op_norm == "add":
            state.add(key)
        else:
            state.discard(key)
    return state


def test_apply_equals_replay(spark):
    folder = data_dir("sf0.001")
    t = spark.read.parquet(f"{folder}/triples.parquet")
    ch = spark.read.parquet(f"{folder}/changesets.parquet")
    got = {tuple(r) for r in CH.apply_changes(t, ch).collect()}
    assert got == _replay(spark, folder)


def test_release_diff_is_set_difference(spark):
    folder = data_dir("odd")
    t = spark.read.parquet(f"{folder}/triples.parquet")
    ch = spark.read.parquet(f"{folder}/changesets.parquet")
    base = {tuple(r) for r in normalized(t).distinct().collect()}
    cur = {tuple(r) for r in CH.apply_changes(t, ch).collect()}
    diff = {(tuple(r[c] for c in TRIPLE_KEY), r.change) for r in CH.release_diff(t, ch).collect()}
    assert diff == {(k, "added") for k in cur - base} | {(k, "removed") for k in base - cur}


def test_stream_equals_batch(spark):
    folder = data_dir("odd")
    batch = {tuple(r) for r in jobs.apply_changesets(spark, folder).collect()}
    stream = {tuple(r) for r in jobs.stream_apply_changesets(spark, folder).collect()}
    assert stream == batch
    usage = {(r.dump_id, r.property): r.triples for r in jobs.stream_property_usage(spark, folder).collect()}
    want = {}
    for k in batch:
        want[(k[0], k[3])] = want.get((k[0], k[3]), 0) + 1
    assert usage == want


def test_rejected_changes_cover_bad_ops_and_lines(spark):
    folder = data_dir("sf0.001")
    rej = jobs.rejected_changes(spark, folder)
    con = duckdb.connect()
    bad_ops = con.execute(f"SELECT count(*) FROM '{folder}/changesets.parquet' "
                          "WHERE lower(trim(op)) NOT IN ('add', 'delete')").fetchone()[0]
    assert rej.where(~F.lower(F.trim("op")).isin("add", "delete")).count() == bad_ops
    assert rej.where(F.col("reason").isNull()).count() == 0


def test_hourly_counts_match_rule(spark):
    folder = data_dir("sf0.001")
    got = {(r.dump_id, r.window_start): (r.adds, r.deletes) for r in jobs.changes_per_hour(spark, folder).collect()}
    con = duckdb.connect()
    rows = con.execute(f"""
        WITH f AS (SELECT *, lower(trim(op)) AS o FROM '{folder}/changesets.parquet'
                   QUALIFY row_number() OVER (PARTITION BY dump_id, seq ORDER BY change_id) = 1)
        SELECT dump_id, date_trunc('hour', published_at) w, count(*) FILTER (WHERE o = 'add'),
               count(*) FILTER (WHERE o = 'delete') FROM f
        WHERE o IN ('add', 'delete') AND arrived_at <= date_trunc('hour', published_at) + INTERVAL 3 HOUR
        GROUP BY ALL""").fetchall()
    assert got == {(d, w): (a, x) for d, w, a, x in rows}


def test_profile_after_changes_counts_current_state(spark):
    folder = data_dir("sf0.001")
    cur = jobs.apply_changesets(spark, folder)
    got = {r.dump_id: (r.triples, r.subjects, r.properties, r.classes)
           for r in jobs.profile_after_changes(spark, folder).collect()}
    rows = cur.collect()
    want = {}
    for d in {r.dump_id for r in spark.read.parquet(f"{folder}/triples.parquet").select("dump_id").collect()}:
        mine = [r for r in rows if r.dump_id == d]
        want[d] = (len(mine), len({r.s for r in mine}), len({r.p for r in mine}),
                   len({r.o for r in mine if r.p == "http://www.w3.org/1999/02/22-rdf-syntax-ns#type"
                        and r.o_kind == "iri"}))
    assert got == want


def _feed(spark, rows):
    """Invented changes (change_id, seq, op, object) of one dump."""
    return spark.createDataFrame(
        [(i, 1, seq, op, f'<http://e/s> <http://e/p> "{o}" .' if o else "no statement") for i, seq, op, o in rows],
        "change_id long, dump_id long, seq long, op string, line string").withColumns(
        {"published_at": F.timestamp_seconds("seq").cast("timestamp_ntz"), "arrived_at": F.col("published_at")})


def _base(spark):
    return spark.createDataFrame([(1, "http://e/s", "iri", "http://e/p", "old", "literal", None, None)],
                                 "dump_id long, s string, s_kind string, p string, o string, o_kind string, "
                                 "o_datatype string, o_lang string")


def test_update_resumes_after_the_last_applied_change(spark):
    root = scratch_path(spark, "resume")
    changes = [(1, 1, "add", "a"), (2, 2, " Delete", "old"), (3, 3, "move", "a"), (4, 4, "add", None)]
    for _ in range(2):
        assert [r.o for r in CH.update_current(_base(spark), _feed(spark, changes), root).collect()] == ["a"]
        assert spark.read.parquet(root + "/progress").count() == 1
    changes += [(5, 5, "delete", "a"), (6, 6, "add", "b")]
    assert [r.o for r in CH.update_current(_base(spark), _feed(spark, changes), root).collect()] == ["b"]
    assert spark.read.parquet(root + "/*/rejected").count() == 2


def test_changes_that_come_late_still_count(spark):
    root = scratch_path(spark, "late")
    for changes, want in (([], ["old"]), ([(3, 3, "add", "a"), (4, 4, "delete", "old")], ["a"]),
                          # Older changes of the same triples, and one of another triple, come only now.
                          ([(5, 1, "delete", "a"), (6, 2, "add", "old"), (7, 2, "add", "x"), (8, 0, "add", "b")], ["a", "b"]),
                          # A delivery with a smaller id replaces the one that added "b".
                          ([(1, 0, "add", "c")], ["a", "c"]), ([(1, 0, "add", "c")], ["a", "c"])):
        got = CH.update_current(_base(spark), _feed(spark, changes), root)
        assert sorted(r.o for r in got.collect()) == want


def test_hours_close_and_the_smallest_delivery_decides(spark):
    folder, root = scratch_path(spark, "feed"), scratch_path(spark, "hours")

    def after(rows):
        """Changes (change_id, seq, op, hour published, hour arrived) come in; returns all hours and the closed ones."""
        spark.createDataFrame([(i, 1, seq, op, "", float(p), float(a)) for i, seq, op, p, a in rows],
                              "change_id long, dump_id long, seq long, op string, line string, p double, a double").withColumns(
            {"published_at": F.expr("timestamp_ntz'2024-01-01 00:00:00' + make_dt_interval(0, 0, 0, p * 3600)"),
             "arrived_at": F.expr("timestamp_ntz'2024-01-01 00:00:00' + make_dt_interval(0, 0, 0, a * 3600)")}
        ).drop("p", "a").coalesce(1).write.mode("append").parquet(folder + "/changesets.parquet")
        for _ in range(2):
            counts = jobs.changes_per_hour(spark, folder, root)
        return ([{r.window_start.hour: (r.adds, r.deletes) for r in df.collect()} for df in (counts, hourly_counts(spark, root, True))])

    # Change 2 was delivered twice: the larger id came first, and late.
    assert after([(9, 2, "add", 0.5, 3.5), (2, 2, "add", 0.5, 0.6), (3, 3, " Delete", 0.7, 3.0), (4, 4, "move", 0.7, 0.7)]) == [{0: (1, 1)}] * 2
    assert after([(12, 5, "add", 1.5, 3.6), (13, 6, "add", 0.1, 0.2)]) == [{0: (1, 1), 1: (1, 0)}, {0: (1, 1)}]
    assert after([(11, 5, "delete", 1.5, 3.7), (14, 7, "add", 3.0, 9.0)]) == [{0: (1, 1), 1: (0, 1)}] * 2


def test_history_periods(spark):
    changes = [(1, 1, "add", "old"), (2, 2, "delete", "old"), (3, 3, "delete", "old"), (4, 4, "add", "old"),
               (5, 5, "add", "new"), (9, 6, "add", "other"), (8, 6, "delete", "old")]
    got = {(r.o, r.from_seq, r.to_seq) for r in CH.triple_history(_base(spark), _feed(spark, changes)).collect()}
    assert got == {("old", None, 2), ("old", 4, 6), ("new", 5, None)}


def test_history_reads_only_what_it_needs(spark, tmp_path):
    _feed(spark, [(1, 1, "add", "a")]).write.parquet(str(tmp_path / "changes"))
    history = CH.triple_history(_base(spark), spark.read.parquet(str(tmp_path / "changes")))
    plan = history._jdf.queryExecution().executedPlan().toString()
    assert "published_at" in plan and "arrived_at" not in plan


def test_history_ends_in_the_current_state(spark):
    history = jobs.triple_history(spark, data_dir("sf0.001")).where("to_seq is null").select(*TRIPLE_KEY)
    current = jobs.apply_changesets(spark, data_dir("sf0.001"))
    assert history.exceptAll(current).isEmpty() and current.exceptAll(history).isEmpty()


def test_stream_resumes_and_takes_the_smallest_delivery(spark):
    folder, root = scratch_path(spark, "feed"), scratch_path(spark, "stream")
    _base(spark).write.parquet(folder + "/triples.parquet")
    for changes, want in (([(5, 1, "add", "a"), (6, 2, "add", "b")], ["a", "b", "old"]),
                          ([(4, 1, "delete", "old"), (7, 3, "stop", "b")], ["b"])):
        _feed(spark, changes).repartition(2).write.mode("append").parquet(folder + "/changesets.parquet")
        for _ in range(2):
            assert sorted(r.o for r in jobs.stream_apply_changesets(spark, folder, root).collect()) == want
        usage = jobs.stream_property_usage(spark, folder, root).collect()
        assert [tuple(r) for r in usage] == [(1, "http://e/p", len(want))]
    assert spark.read.parquet(root + "/*/rejected").count() == 1


def test_profile_diff_after_changes_equals_cellwise_comparison(spark):
    from lodlens.plans import profile as P
    from lodlens.session import cut_lineage

    folder = data_dir("sf0.001")
    t = spark.read.parquet(f"{folder}/triples.parquet")
    ch = spark.read.parquet(f"{folder}/changesets.parquet")
    cell = ["dump_id", "criterion", "measure", "key", "key2"]

    def cells(df):
        return {tuple(r[c] for c in cell): (r.n, r.number, r.time) for r in df.collect()}

    before = cells(P.profile_table(cut_lineage(normalized(t).distinct())))
    after = cells(P.profile_table(cut_lineage(CH.apply_changes(t, ch))))

    def same(x, y):
        if x is None or y is None:
            return x is None and y is None
        if isinstance(x, float):
            return abs(x - y) <= 1e-9 * max(1.0, abs(x), abs(y))
        return x == y

    want = {}
    for k in before.keys() | after.keys():
        b, a = before.get(k, (None,) * 3), after.get(k, (None,) * 3)
        if not all(same(x, y) for x, y in zip(b, a)):
            want[k] = (b[0], a[0], b[1], a[1], b[2], a[2])
    got = {tuple(r[c] for c in cell): (r.n_before, r.n_after, r.number_before, r.number_after,
                                         r.time_before, r.time_after)
           for r in jobs.profile_diff_after_changes(spark, folder).collect()}
    assert got == want
    # The feed changes every dump's triple count by the size of its set difference.
    cur = {tuple(r) for r in CH.apply_changes(t, ch).collect()}
    base = {tuple(r) for r in normalized(t).distinct().collect()}
    for (d, crit, measure, _, _), (nb, na, *_rest) in got.items():
        if crit == "triple_count":
            assert na - nb == len([k for k in cur if k[0] == d]) - len([k for k in base if k[0] == d])
