"""Trace parsing and link measurement on small hand-made traces."""

import pytest
from pyspark.sql import functions as F

from tracecast.functions.expr import first_two_tokens
from tracecast.operators import measure as MS
from tracecast.operators import summary as SM
from tracecast.plans.measure import tag_runs_capacity
from tracecast.sources.trace import parse_trace_lenient, parse_trace_lines, read_trace_text, trace_line_quarantine

# A made-up trace with one example of each edge case: a comment, a dequeue,
# forwarding at a tied timestamp, a legacy send, a resend without packet id, a
# send on a window boundary, an unmatched receive, a bad number, a short line
# and a receive-only window.
EDGE_TRACE = [
    "# comment",
    "+ 0.10 0 1 cbr 1000 ------- 1 0.0 2.0 0 10",
    "- 0.10 0 1 cbr 1000 ------- 1 0.0 2.0 0 10",
    "r 0.11 0 1 cbr 1000 ------- 1 0.0 2.0 0 10",
    "+ 0.11 1 2 cbr 1000 ------- 1 0.0 2.0 0 10",
    "r 0.14 1 2 cbr 1000 ------- 1 0.0 2.0 0 10",
    "s 0.50 0 1 cbr 1000 ------- 1 0.0 2.0 1 11",
    "d 0.52 1 2 cbr 1000 ------- 1 0.0 2.0 1 11",
    "+ 0.90 0 1 cbr 500 ------- 1 0.0 2.0 2",
    "+ 0.95 0 1 cbr 500 ------- 1 0.0 2.0 2",
    "+ 1.00 0 1 cbr 1000 ------- 1 0.0 2.0 3 13",
    "r 1.05 1 2 cbr 500 ------- 1 0.0 2.0 2",
    "r 1.20 1 2 cbr 1000 ------- 1 0.0 2.0 9 99",
    "+ oops 0 1 cbr 1000 ------- 1 0.0 2.0 4 14",
    "d 1.50",
    "r 2.10 1 2 cbr 1000 ------- 1 0.0 2.0 3 13",
]


def lines_frame(spark, lines, run_id=1, file_name="run1/out.tr"):
    rows = [(run_id, file_name, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "run_id bigint, file_name string, line_no bigint, line string")


def no_runs(spark):
    return spark.createDataFrame([], "run_id bigint, capacity_bps bigint")


def test_chosen_events_are_those_of_the_whole_trace(spark):
    lines = lines_frame(spark, [*EDGE_TRACE, *[f" \t{line}" for line in EDGE_TRACE], "rx 1.0 1 2 cbr 1 - 1 0.0 2.0 3 13", "", "  "])
    for events in ("r", "+srd"):
        chosen = sorted(map(tuple, parse_trace_lines(lines, events=events).collect()))
        assert chosen and chosen == sorted(tuple(r) for r in parse_trace_lines(lines).collect() if r.event in tuple(events))


def test_only_the_first_two_tokens_are_split(spark):
    lines = ["+ 0.1 0 1 cbr", " \t r\t2\r\n", "d", "  # 1.0 x", "", " \t"]
    rows = spark.createDataFrame(list(enumerate(lines)), "n int, line string").select("line", first_two_tokens(F.col("line")).alias("two"))
    assert all(r.two == r.line.split()[:2] for r in rows.collect())


def test_window_metrics_of_edge_trace(spark):
    trace = parse_trace_lines(lines_frame(spark, EDGE_TRACE))
    got = MS.label_congestion(MS.measure_windows(trace, no_runs(spark))).orderBy("window_idx").collect()
    assert [
        (
            r.time_window,
            r.packets_sent,
            r.packets_received,
            r.packets_dropped,
            r.packet_loss_rate,
            r.avg_delay,
            r.throughput,
            r.link_utilization,
            r.congestion,
        )
        for r in got
    ] == [
        (0.0, 4, 1, 1, 25.0, 0.04, 0.008, 1.6, 1),
        (1.0, 1, 2, 0, 0.0, 0.1, 0.012, 2.4, 1),
    ]


def test_repeated_lines_count_once(spark):
    doubled = lines_frame(spark, EDGE_TRACE).unionByName(lines_frame(spark, EDGE_TRACE))
    trace = parse_trace_lines(doubled)
    assert trace.count() == parse_trace_lines(lines_frame(spark, EDGE_TRACE)).count() == 13


def test_quarantine_reasons(spark):
    lines = ["", "   ", "# header", "  #x 1 2", "r 1.0 0 1", "+ oops 0 1 cbr 1000 - 1 0.0 2.0 4",
             "+ 1.0 0 1 cbr 1,0 - 1 0.0 2.0 4", "+\t1.0 0 1 cbr 10 - 1 0.0 2.0 4\r"]
    got = {r.line_no: r.reason for r in trace_line_quarantine(lines_frame(spark, lines)).collect()}
    assert got == {1: "blank", 2: "blank", 3: "comment", 4: "comment", 5: "short", 6: "bad_time", 7: "bad_size"}
    parsed = parse_trace_lines(lines_frame(spark, lines)).collect()
    assert len(parsed) == 1 and parsed[0].t_us == 1_000_000 and parsed[0].packet_id == "0.0-2.0-4"


def test_decimal_times_are_exact(spark):
    lines = ["+ 0.3 0 1 cbr 1 - 1 0.0 2.0 1", "+ 13. 0 1 cbr 1 - 1 0.0 2.0 2", "+ 2.000001 0 1 cbr 1 - 1 0.0 2.0 3"]
    got = sorted(r.t_us for r in parse_trace_lines(lines_frame(spark, lines)).collect())
    assert got == [300_000, 2_000_001, 13_000_000]


def test_delay_matches_latest_strictly_earlier_send(spark):
    lines = [
        "+ 1.000 0 1 cbr 1 - 1 0.0 2.0 1 7",
        "+ 1.500 0 1 cbr 1 - 1 0.0 2.0 1 7",  # resend replaces the first send
        "r 1.500 1 2 cbr 1 - 1 0.0 2.0 1 7",  # tie with the resend: matches the first
        "r 1.800 1 2 cbr 1 - 1 0.0 2.0 1 7",
        "r 0.500 1 2 cbr 1 - 1 0.0 2.0 1 7",  # before any send: no delay
    ]
    ends = MS.endpoint_events(parse_trace_lines(lines_frame(spark, lines)))
    got = sorted((r.t_us, r.delay_us) for r in MS.packet_delays(ends).collect())
    assert got == [(1_500_000, 500_000), (1_800_000, 300_000)]


def test_delay_across_time_slices_and_hot_keys(spark):
    """One packet key used all run long: matches cross slice boundaries like a single window would."""
    lines = []
    for i in range(400):
        t = i * 0.137
        lines.append(f"+ {t:.3f} 0 1 cbr 1 - 1 0.0 2.0 0 7")
        lines.append(f"r {t + 0.05 + (i % 3) * 0.4:.3f} 1 2 cbr 1 - 1 0.0 2.0 0 7")
    ends = MS.endpoint_events(parse_trace_lines(lines_frame(spark, lines)))
    got = sorted((r.t_us, r.delay_us) for r in MS.packet_delays(ends).collect())
    sends = sorted(round(i * 0.137 * 1e6) for i in range(400))
    want = []
    for i in range(400):
        t = round((i * 0.137 + 0.05 + (i % 3) * 0.4) * 1e6)
        earlier = [s for s in sends if s < t]
        want.append((t, t - max(earlier)))
    assert got == sorted(want)


def test_as_of_drops_line_copies_itself(spark):
    """Copies of sends, receives and drops reach the as-of match un-deduplicated; each line counts once."""
    lines = []
    for i in range(300):
        t = i * 0.071
        lines.append(f"+ {t:.3f} 0 1 cbr 1 - 1 0.0 2.0 0 7")
        lines.append(f"r {t + 0.02 + (i % 4) * 0.3:.3f} 1 2 cbr 1 - 1 0.0 2.0 0 7")
        if i % 10 == 0:
            lines.append(f"d {t + 0.01:.3f} 1 2 cbr 1 - 1 0.0 2.0 0 7")
    clean = lines_frame(spark, lines)
    # Every third line shipped twice more, as re-shipped chunks are.
    copies = clean.where("line_no % 3 = 0")
    shipped = clean.unionByName(copies).unionByName(copies)
    raw = parse_trace_lines(shipped, dedupe=False)
    got = sorted((r.line_no, r.t_us, r.delay_us) for r in MS.packet_delays(MS.endpoint_events(raw)).collect())
    sends = sorted(round(i * 0.071 * 1e6) for i in range(300))
    want = []
    for line_no, line in enumerate(lines, start=1):
        if line.startswith("r "):
            t = round(float(line.split()[1]) * 1e6)
            want.append((line_no, t, t - max(s for s in sends if s < t)))
    assert got == sorted(want)
    hops = MS.hop_events(raw, ("+", "r", "d"))
    assert hops.count() == len(lines)
    assert hops.select("file_name", "line_no").distinct().count() == len(lines)
    summary = SM.run_summary(raw).first()
    clean_summary = SM.run_summary(parse_trace_lines(clean, dedupe=False)).first()
    assert summary == clean_summary
    assert (summary.packets_sent, summary.packets_received, summary.packets_dropped) == (300, 300, 30)


def test_run_summary_and_nominal_of_edge_trace(spark):
    summary = SM.run_summary(parse_trace_lines(lines_frame(spark, EDGE_TRACE))).first()
    assert (summary.packets_sent, summary.packets_received, summary.packets_dropped) == (5, 5, 1)
    assert summary.avg_delay_ms == pytest.approx(310.0)
    assert summary.throughput_mbps == pytest.approx(0.012)
    nominal = SM.nominal_summary(parse_trace_lenient(lines_frame(spark, EDGE_TRACE))).first()
    assert (nominal.sent, nominal.received, nominal.dropped) == (6, 5, 2)


def pair_trace(drop_every, delay_ms):
    """1,000 packets enqueued every 10 ms; every ``drop_every``-th dropped after 20 ms, the rest received."""
    out = []
    for i in range(1000):
        t = i * 10
        out.append(f"+ {t / 1000:.3f} 0 1 cbr 1000 ------- 1 0.0 1.0 {i}")
        if i % drop_every == 0:
            out.append(f"d {(t + 20) / 1000:.3f} 1 2 cbr 1000 ------- 1 0.0 1.0 {i}")
        else:
            out.append(f"r {(t + delay_ms) / 1000:.3f} 2 3 cbr 1000 ------- 1 0.0 1.0 {i}")
    return out


def test_baseline_candidate_comparison(spark):
    lines = lines_frame(spark, pair_trace(5, 50), 1, "b/out.tr").unionByName(
        lines_frame(spark, pair_trace(20, 30), 2, "c/out.tr")
    )
    trace = parse_trace_lines(lines)
    summary = SM.run_summary(trace)
    s = {r.run_id: r for r in summary.collect()}
    assert (s[1].packets_sent, s[1].packets_received, s[1].packets_dropped) == (1000, 800, 200)
    assert s[1].avg_delay_ms == pytest.approx(50.0) and s[2].avg_delay_ms == pytest.approx(30.0)
    assert s[1].throughput_mbps == pytest.approx(0.581818, abs=1e-6)
    assert MS.throughput_series(trace).where("run_id = 1").count() == 11
    pairs = spark.createDataFrame([(10, 1, 2)], "pair_id bigint, baseline_run_id bigint, candidate_run_id bigint")
    c = SM.compare_runs(summary, pairs).first()
    assert c.drop_reduction == pytest.approx(75.0) and c.loss_reduction == pytest.approx(75.0)
    assert c.delay_reduction == pytest.approx(40.0)
    assert c.throughput_gain == pytest.approx(18.75) and c.delivery_gain == pytest.approx(18.75)
    assert c.average == pytest.approx(63.333333, abs=1e-5) and c.verdict == "SIGNIFICANT"
    assert SM.comparison_report(SM.compare_runs(summary, pairs)).count() == 7
    nominal = {r.run_id: r for r in SM.nominal_summary(parse_trace_lenient(lines)).collect()}
    assert (nominal[1].throughput_mbps, nominal[2].throughput_mbps) == (0.43, 0.51)
    assert (nominal[1].ms_per_receive, nominal[2].ms_per_receive) == (18.75, 15.79)
    # Packets reach node 3 but are addressed to node 1: no end-to-end receive.
    assert MS.measure_windows(trace, no_runs(spark)).count() == 0


def test_comparison_reads_only_paired_runs(spark):
    """Runs outside every complete pair are cut before parsing and leave the comparison unchanged."""
    # Made-up pair requests: a repeated pair, and a pair whose candidate is missing.
    pairs = spark.createDataFrame(
        [(10, 1, 2), (11, 1, 2), (12, 3, None)], "pair_id bigint, baseline_run_id bigint, candidate_run_id bigint"
    )
    assert sorted(r.run_id for r in SM.paired_run_ids(pairs).collect()) == [1, 2]
    lines = (
        lines_frame(spark, pair_trace(5, 50), 1, "b/out.tr")
        .unionByName(lines_frame(spark, pair_trace(20, 30), 2, "c/out.tr"))
        .unionByName(lines_frame(spark, pair_trace(2, 90), 3, "x/out.tr"))
    )
    paired = lines.join(SM.paired_run_ids(pairs), "run_id", "left_semi")
    full = SM.compare_runs(SM.run_summary(parse_trace_lines(lines)), pairs)
    cut = SM.compare_runs(SM.run_summary(parse_trace_lines(paired)), pairs)
    assert sorted(full.collect()) == sorted(cut.collect())
    assert sorted(r.pair_id for r in cut.collect()) == [10, 11]


def test_unregistered_and_zero_capacity(spark):
    trace = parse_trace_lines(lines_frame(spark, EDGE_TRACE))
    zero = spark.createDataFrame([(1, 0)], "run_id bigint, capacity_bps bigint")
    got = MS.measure_windows(trace, zero).orderBy("window_idx").collect()
    assert [r.link_utilization for r in got] == [0.0, 0.0]
    nulls = spark.createDataFrame([(1, None)], "run_id bigint, capacity_bps bigint")
    got = MS.measure_windows(trace, nulls).orderBy("window_idx").collect()
    assert [r.link_utilization for r in got] == [1.6, 2.4]


def test_half_up_rounding_in_integers(spark):
    from tracecast.functions.expr import round_ratio

    df = spark.createDataFrame([(2675, 1000), (125, 1000), (1005, 1000), (1, 3)], "n bigint, d bigint")
    got = [r.x for r in df.select(round_ratio(F.col("n"), F.col("d"), 2).alias("x")).collect()]
    assert got == [2.68, 0.13, 1.01, 0.33]


def test_rerunning_a_run_replaces_only_its_windows(spark, tmp_path):
    from tracecast.plans.measure import read_windows, store_windows

    cols = (
        "run_id bigint, window_idx bigint, time_window double, packets_sent bigint, packets_received bigint, "
        "packets_dropped bigint, packet_loss_rate double, avg_delay double, throughput double, link_utilization double"
    )

    def w(run, idx, sent):
        return (run, idx, float(idx), sent, sent, 0, 0.0, 0.01, 0.1, 5.0)

    path = str(tmp_path / "windows")
    store_windows(spark.createDataFrame([w(1, 0, 10), w(1, 1, 10), w(2, 0, 20)], cols), path)
    store_windows(spark.createDataFrame([w(1, 0, 99)], cols), path)
    got = sorted((r.run_id, r.window_idx, r.packets_sent) for r in read_windows(spark, path).collect())
    assert got == [(1, 0, 99), (2, 0, 20)]


def test_text_and_table_traces_measure_alike(spark, tmp_path):
    lines = ["# header", *[f"+ 0.{i:03d} 1 2 tcp 1000 --- 1 1.0 2.0 {i} {i}" for i in range(50)]]
    lines += [f"r 0.{i + 100:03d} 1 2 tcp 1000 --- 1 1.0 2.0 {i} {i}" for i in range(50)]
    folder = tmp_path / "7"
    folder.mkdir()
    (folder / "out.tr").write_text("\n".join(lines))
    text = read_trace_text(spark, str(folder))
    table = spark.createDataFrame([(7, "f", i, line) for i, line in enumerate(lines)], "run_id long, file_name string, line_no long, line string")
    for summary, parse in ((SM.run_summary, parse_trace_lines), (SM.nominal_summary, parse_trace_lenient)):
        found = summary(parse(text, dedupe=False)).collect()
        assert found == summary(parse(table, dedupe=False)).collect() and found[0][1] == 50


def test_runs_with_other_events_only_are_summarised(spark):
    table = spark.createDataFrame([(3, "f", 1, "- 0.5 1 2 tcp 1000 --- 1 1.0 2.0 1 1")], "run_id long, file_name string, line_no long, line string")
    assert [tuple(r)[:4] for r in SM.run_summary(parse_trace_lines(table)).collect()] == [(3, 0, 0, 0)]
    assert [tuple(r)[:4] for r in SM.nominal_summary(parse_trace_lenient(table)).collect()] == [(3, 0, 0, 0)]


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_nominal_summary_counts_lines_once_without_sorting_them(spark):
    # Made-up lines with numbers on both sides of a block, far apart, negative and repeated.
    numbers = [0, 1, 63, 64, 65, -1, -64, -65, 2**62, 2**62 + 1]
    rows = [(1, f, n, "+r-d"[n % 4] + " 1.0 0 1") for f in "ab" for n in numbers]
    lines = spark.createDataFrame(rows * 3, "run_id bigint, file_name string, line_no bigint, line string")
    nominal = SM.nominal_summary(parse_trace_lenient(lines, dedupe=False))
    assert tuple(nominal.first())[:4] == (1, *[sum(r[3][0] == code for r in rows) for code in "+rd"])
    assert "Sort" not in plan_of(nominal)


def test_runs_are_counted_by_blocks_of_lines(spark):
    line = "+ 1.0 0 1 cbr 1000 - 1 0.0 2.0 0 10"
    lines = spark.range(3000).selectExpr("1L AS run_id", "'a' AS file_name", "id % 1000 AS line_no", f"'{line}' AS line")
    runs = spark.createDataFrame([(1, 7, " A ")], "run_id bigint, capacity_bps bigint, scenario string")
    tagged = tag_runs_capacity(parse_trace_lines(lines, dedupe=False), runs)
    assert [tuple(r) for r in tagged.collect()] == [(1, 1000, 7, "a")]
    assert "bit_or" in plan_of(tagged)
