"""Whole corpus jobs on small made-up tables, against plain Python."""

import hashlib
import os
import re

from tokenizers import Tokenizer

from tracecast.llm import jobs
from tracecast.llm.decontaminate import find_test_passages
from tracecast.llm.packing import pack_pieces


def test_archived_pages_keep_their_size_and_digest(spark, tmp_path):
    shared, other = "<p>é shared</p>" * 100, "<p>other</p>" * 200
    html = {-5: shared, 2: shared, 3: shared, 4: None, 6: "", 7: "short", 8: "short", 9: other, -10: other, 11: "x" * 70_000}
    spark.createDataFrame([(i, None if i == 9 else f"http://a/{i}", h) for i, h in html.items()], "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    want = set()
    for page_id, text in html.items():
        payload = (text or "").encode()
        last = max(i for i, t in html.items() if (t or "").encode() == payload)
        revisit = len(payload) >= 1000 and last != page_id
        want.add((page_id, len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if revisit else "response", last if revisit else None))
    rows = jobs.page_archives(spark, str(tmp_path)).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()
    assert len(rows) == len(html) and {tuple(r) for r in rows} == want


def test_document_sequences_are_gapless_and_whole(spark, tmp_path):
    texts = {1: "one two three", 2: None, 3: "", 4: "word " * 5000, 5: "one two three", -6: "été 123"}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = jobs.document_sequences(spark, str(tmp_path)).collect()
    total = {i: len(library.encode(t or "", add_special_tokens=False).ids) + 1 for i, t in texts.items()}
    for i, n in total.items():
        at = 0
        for r in sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece):
            assert r.start == at
            at += r.length
        assert at == n
    sequences = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert sequences.get(r.sequence_id, 0) == r.offset
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 2048 and len(sequences) == -(-sum(total.values()) // 2048)


def test_document_contamination_counts_words_of_windows(spark, tmp_path):
    item = [f"w{i}" for i in range(20)]
    benchmark = {"b": " ".join(item), "a": "Tiny Item", "c": None}
    texts = {1: "x " * 30 + " ".join(item[3:17]), 2: " ".join(item[:12]), 3: None, 4: "tiny, ITEM! " + "y " * 50, 5: ""}
    spark.createDataFrame(list(benchmark.items()), "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    words = lambda text: re.findall(r"[a-z0-9]+", (text or "").lower())
    for r in jobs.document_contamination(spark, str(tmp_path)).collect():
        own, hit, items = words(texts[r.doc_id]), set(), set()
        for name, text in benchmark.items():
            phrase = words(text)
            for k in range(max(1, len(phrase) - 12) if phrase else 0):
                window = phrase[k : k + 13]
                for at in range(len(own) - len(window) + 1):
                    if own[at : at + len(window)] == window:
                        hit |= set(range(at, at + len(window)))
                        items.add(name)
        digest = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        assert tuple(r)[1:6] == (len(own), len(hit), len(items), digest, bool(hit) and 20 * len(hit) >= len(own))


def test_columns_with_working_names_survive(spark):
    names = ["_first", "_slot", "_rank", "_own", "_found", "c0", "c1"]
    rows = spark.createDataFrame([("a b", 3, *range(7)), ("c", 2, *range(7))], ["text", "length", *names]).selectExpr("text", "int(length) length", *names)
    items = spark.createDataFrame([("i", "a b")], "item_id string, text string")
    for found in (pack_pieces(rows, 5), find_test_passages(rows, items), find_test_passages(rows, items.union(items.selectExpr("'j'", "'c'")), block_chars=1)):
        assert [tuple(r) for r in found.select(names).collect()] == [tuple(range(7))] * 2
