"""Piece encoding, token alignment and lexical search against the libraries and plain Python, on made-up rows."""

import hashlib
import json
import math
import os
import random
import re
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tracecast.llm import jobs
from tracecast.llm.lexical_search import search_documents
from tracecast.llm.sentencepieces import PieceCodec, decode_pieces, encode_pieces
from tracecast.llm.token_alignment import align_tokens, token_bytes

BYTE_BPE, PIECES = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
ODD_TEXTS = [None, "", " ", "a", "the cat", "the cat", "  two  blanks \n\t\r\n", "▁marked▁", "<s> <0x41> <|endoftext|> b", "日本語 \U0001f9ff é́", "x" * 5000, " " * 3000]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=PIECES)


@pytest.fixture()
def tables(spark, tmp_path):
    """Documents and benchmark items of made-up words, with odd texts, a repeated item and a null one."""
    pick = random.Random(3)
    words = ["net", "Link", "loss", "délai", "trace", "of", "of", "the", "the", "the", "42", "queue-depth"]
    texts = [*ODD_TEXTS, *[" ".join(pick.choices(words, k=pick.randrange(1, 60))) for _ in range(80)]]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    items = [(1, "loss of the link"), (2, "LINK délai"), (3, ""), (4, None), (2, "42"), (None, "queue"), (5, "unseen words")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path), texts, items


def test_codec_equals_the_library(library):
    codec, pick = PieceCodec(PIECES), random.Random(5)
    ids = lambda text: memoryview(codec.encode(text)).cast("i").tolist()
    marks = list("aehtinors.,  \t\n▁<>0xé日本中のя́Ω\U0001f600\U0001f9ff​\r\x00")
    for round_ in range(4000):
        text = "".join(pick.choices(marks, k=pick.randrange(1, 30)))
        if round_ % 3 == 0:
            text = "".join(pick.choices(codec.pieces[259:], k=pick.randrange(1, 8))).replace("▁", " ")
        assert ids(text) == library.encode(text), repr(text)
        some = pick.choices(range(700), k=pick.randrange(6))
        assert codec.decode(some) == library.decode(some), some
    for text in (" " * 100_000, "a" * 100_000, "日本" * 50_000):
        assert ids(text) == library.encode(text)


def test_encoding_keeps_other_columns(spark, library):
    rows = spark.createDataFrame([(text, "kept", [7]) for text in ODD_TEXTS], "text string, `a.b` string, piece_ids array<int>")
    found = decode_pieces(encode_pieces(rows, PIECES), PIECES).collect()
    assert len(found) == len(ODD_TEXTS)
    for row in found:
        assert (row["a.b"], row.piece_ids) == ("kept", library.encode(row.text or ""))
        assert row.decoded == library.decode(row.piece_ids)
    assert encode_pieces(rows.limit(0), PIECES).count() == 0


def test_document_pieces(spark, tables, library):
    folder, texts, _ = tables
    found = {row.doc_id: row for row in jobs.document_pieces(spark, folder).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        ids = library.encode(text or "")
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in (",".join(map(str, ids)), library.decode(ids))]
        assert [found[i].n_tokens, found[i].ids_sha256, found[i].decoded_sha256] == [len(ids), *digests]


def plain_alignment(texts, library):
    """Token counts, groups and links of each text, without any array."""
    with open(BYTE_BPE, encoding="utf-8") as file:
        bytes_a = token_bytes(json.load(file)["model"]["vocab"])
    bytes_b = [bytes([int(p[3:5], 16)]) if library.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(map(library.id_to_piece, range(library.get_piece_size())))]
    full = Tokenizer.from_file(BYTE_BPE)
    full.encode_special_tokens = True
    out = []
    for text in texts:
        a, b = (full.encode(" " + text, add_special_tokens=False).ids, library.encode(text)) if text else ([], [])
        if b"".join(bytes_b[i] for i in b) != b" " * bool(text) + (text or "").encode():
            a, b = [], []
        groups, links, at_a, at_b = [], [], 0, 0
        own_a, own_b, end_a, end_b = [], [], 0, 0
        while at_a < len(a) or at_b < len(b):
            if end_a <= end_b:
                own_a.append(a[at_a])
                end_a, at_a = end_a + len(bytes_a[a[at_a]]), at_a + 1
            else:
                own_b.append(b[at_b])
                end_b, at_b = end_b + len(bytes_b[b[at_b]]), at_b + 1
            if end_a == end_b:
                groups.append(",".join(map(str, own_a)) + "|" + ",".join(map(str, own_b)))
                links.append((own_a[-1], own_b[-1]))
                own_a, own_b = [], []
        out.append((len(a), len(b), ";".join(groups), links))
    return out


@pytest.mark.parametrize("frequent", [1, 3, 100_000])
def test_document_token_alignment(spark, tables, library, monkeypatch, frequent):
    """The counts are the same whether pairs travel with the tasks or through a shuffle."""
    monkeypatch.setattr("tracecast.llm.token_alignment.FREQUENT_PAIRS", frequent)
    folder, texts, _ = tables
    expected = plain_alignment(texts, library)
    counts, best = Counter(link for *_, links in expected for link in links), {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    found = {row.doc_id: row for row in jobs.document_token_alignment(spark, folder).collect()}
    assert len(found) == len(texts)
    for i, (n_a, n_b, groups, links) in enumerate(expected):
        digest = hashlib.sha256(groups.encode()).hexdigest() if groups else ""
        n_best, total = sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links)
        assert tuple(found[i]) == (i, n_a, n_b, len(links), len(links), n_best, total, digest), texts[i]


def test_alignment_keeps_other_columns(spark):
    rows = spark.createDataFrame([("the cat", 1, "x")] * 2, "text string, row int, `n.a` string")
    found = align_tokens(rows, BYTE_BPE, PIECES).collect()
    assert [row["n.a"] for row in found] == ["x", "x"] and len({row["row"] for row in found}) == 2
    assert found[0].groups.count("|") == 2 == len(found[0].same)


def plain_search(texts, items, top=10):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(lower))
    counts = [Counter(terms(text)) for text in texts]
    n_docs, n_all = sum(map(bool, counts)), sum(sum(c.values()) for c in counts)
    asked = {}
    for item, text in items:
        asked.setdefault(item, set()).update(terms(text))
    out = set()
    for item, wanted in asked.items():
        scores = []
        for i, own in enumerate(counts):
            length = 10 + 90 * sum(own.values()) * n_docs // n_all
            weight = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in c for c in counts) + 1)))
            score = sum(weight(t) * (10**9 * own[t] // (1000 * own[t] + 8 * length)) for t in wanted if t in own)
            scores += [(-score, i)] if score else []
        out |= {(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:top], 1)}
    return out


@pytest.mark.parametrize("at_once", [2, 1000])
def test_benchmark_sources(spark, tables, monkeypatch, at_once):
    monkeypatch.setattr("tracecast.llm.lexical_search.ITEMS_AT_ONCE", at_once)
    folder, texts, items = tables
    found = [tuple(row) for row in jobs.benchmark_sources(spark, folder).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_search(texts, items)


def test_search_of_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "n long, text string")
    items = spark.createDataFrame([("x", "a")], "id string, text string")
    assert search_documents(docs.limit(0), "n", items, "id").count() == 0
    assert search_documents(docs, "n", items.limit(0), "id").count() == 0
    assert [tuple(r) for r in search_documents(docs, "n", items, "id").collect()] == [("x", 1, 1, 287 * (10**9 // (1000 + 8 * 100)))]
