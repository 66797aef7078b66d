"""Trace files and the stored window table, on made-up rows."""

from tracecast.operators.links import congestion_episodes, link_report
from tracecast.plans import measure
from tracecast.sources.trace import parse_trace_lines, read_runs
from tracecast.sources.windows import WINDOW_SCHEMA, read_windows, store_windows

LINES = "run_id long, file_name string, line_no long, line string"


def event(code, at, a, b, seq, size=1000):
    return f"{code} {at} {a} {b} cbr {size} --- 1 0.0 2.0 {seq} {seq}"


def test_a_measurement_replaces_what_it_covers(spark, tmp_path):
    path = str(tmp_path / "windows")

    def windows(*rows):
        return spark.createDataFrame([(run, at, float(at), 1, 1, 0, 0.0, 0.0, 0.1, use) for run, at, use in rows], WINDOW_SCHEMA)

    def stored():
        return sorted((r.run_id, r.window_idx, r.link_utilization) for r in read_windows(spark, path).collect())

    runs = lambda *ids: spark.createDataFrame([(i,) for i in ids], "run_id long")
    store_windows(windows((1, 0, 1.0), (1, 5, 1.0), (2, 0, 1.0), (3, 0, 1.0)), path)
    store_windows(windows((1, 0, 2.0), (2, 7, 2.0)), path, runs(1, 3))
    assert stored() == [(1, 0, 2.0), (2, 0, 1.0)]
    store_windows(windows((1, 0, 2.0)), path, runs(1))
    assert stored() == [(1, 0, 2.0), (2, 0, 1.0)]
    store_windows(windows((4, 1, 3.0)), path, everything=True)
    assert stored() == [(4, 1, 3.0)]
    store_windows(windows((1, 9, 4.0)), path)
    store_windows(windows(), path, runs(4))
    assert stored() == [(1, 9, 4.0)]


def test_measuring_again_leaves_one_set_of_windows(spark, tmp_path):
    rows = [(run, "f", 2 * i + k, event(code, i / 4 + k / 10, 0, 2, i)) for run in (1,) for i in range(12) for k, code in enumerate("+r")]
    tables = tmp_path / "tables"
    write = lambda some, mode: spark.createDataFrame(some, LINES).write.mode(mode).parquet(str(tables / "trace_lines.parquet"))
    write(rows, "error")
    spark.createDataFrame([(1, 64000)], "run_id long, capacity_bps long").write.parquet(str(tables / "sim_runs.parquet"))
    first = measure.measure_link_windows_job(spark, str(tables)).collect()
    assert len(first) == 3 and sorted(measure.measure_link_windows_job(spark, str(tables)).collect()) == sorted(first)
    write([(1, "f", 1, "# nothing left"), (2, "g", 1, event("+", 0, 0, 2, 1)), (2, "g", 2, event("r", 0.5, 0, 2, 1))], "overwrite")
    assert [r.run_id for r in measure.measure_link_windows_job(spark, str(tables)).collect()] == [2]


def test_how_a_trace_is_cut_into_files_makes_no_difference(spark, tmp_path):
    """Lines with equal text are separate events, and a packet may be sent in one file and received in another."""
    lines = [event("+", i / 10, 0, 2, i) for i in range(20)] + [event("+", 0.5, 0, 2, 99)] * 2 + ["+ oops", "", "# end"]
    lines += [event("r", i / 10 + 0.05, 0, 2, i) + "\r" for i in range(20)]
    results = []
    for cuts in ([0, len(lines)], [0, 7, 21, 30, len(lines)]):
        folder = tmp_path / f"cut + {len(cuts)} %"
        (folder / "sub").mkdir(parents=True)
        names = [folder / "sub" / f"{len(cuts) - i}.tr" for i in range(len(cuts) - 1)]
        for name, lo, hi in zip(names, cuts, cuts[1:]):
            name.write_bytes("".join(line + "\n" for line in lines[lo:hi]).encode())
        (folder / "other.tr").write_text(event("+", 0, 0, 2, 1))
        manifest = spark.createDataFrame([(str(n), 7, None) for n in names], "path string, run_id long, capacity_bps long")
        assert read_runs(spark, str(folder), manifest).count() == len(lines)
        out = tmp_path / f"out{len(cuts)}"
        results.append(sorted(measure.measure_trace_files(spark, str(folder), manifest, str(out)).collect()))
        skipped = {r.reason: r.lines for r in spark.read.parquet(str(out / "skipped")).collect()}
        assert skipped == {"short": 1, "blank": 1, "comment": 1}
    assert results[0] == results[1] and [(r.packets_sent, r.packets_received, r.avg_delay) for r in results[0]] == [(12, 10, 0.05), (10, 10, 0.05)]


def test_link_report(spark):
    lines = [
        event("+", 0.1, 0, 1, 1), event("r", 0.2, 0, 1, 1), event("s", 0.2, 1, 2, 1), event("r", 0.5, 1, 2, 1),
        event("+", 0.6, 1, 2, 2), event("d", 0.6, 1, 2, 2), event("-", 0.6, 2, 1, 2), event("r", 1.5, 1, 2, 3, 250),
        event("d", 0.1, 5, 6, 9),
    ]
    trace = parse_trace_lines(spark.createDataFrame([(1, "f", i, line) for i, line in enumerate([*lines, lines[0]])], LINES))
    found = {(r.from_node, r.to_node): tuple(r)[3:] for r in link_report(trace).collect()}
    assert found == {
        ("0", "1"): (2, 1, 0, 0.0, 100.0, 0.008, False),
        ("1", "2"): (2, 2, 1, 50.0, 300.0, 0.008, True),
        ("5", "6"): (0, 0, 1, 0.0, 0.0, 0.0, True),
    }


def test_episodes_cross_the_ranges_they_are_counted_in(spark):
    hot = [*range(4090, 4100), *range(8191, 8193), 9000]
    rows = [(1, at, 5, 90.0, None, None, int(at in hot)) for at in range(4080, 9002)] + [(2, 0, 1, None, 20.0, 0.1, 1)]
    schema = "run_id long, window_idx long, packets_dropped long, link_utilization double, packet_loss_rate double, avg_delay double, congestion int"
    found = sorted(tuple(r)[:5] for r in congestion_episodes(spark.createDataFrame(rows, schema)).collect())
    assert found == [(1, 4090, 4099, 10, 50), (1, 8191, 8192, 2, 10), (1, 9000, 9000, 1, 5), (2, 0, 0, 1, 1)]


def test_lines_of_files_are_matched_where_they_are_read(spark, tmp_path):
    for run in (1, 2):
        (tmp_path / f"{run}.tr").write_text(event("+", 0, 0, 2, run) + "\n")
    manifest = spark.createDataFrame([(str(tmp_path / "1.tr"), 7)], "path string, run_id long")
    lines = read_runs(spark, str(tmp_path), manifest)
    assert [(r.run_id, r.line) for r in lines.collect()] == [(7, event("+", 0, 0, 2, 1))]
    plan = lines._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
