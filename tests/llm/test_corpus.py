"""Grouping, packing, archives, chats and addresses against plain Python versions, on made-up rows."""

import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from tracecast.llm import chat, minhash, packing, passages, similar_texts, url_filter, warc
from tracecast.session import work_path


def similarity(a, b):
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} for w in (a.split(), b.split())]
    return len(sets[0] & sets[1]) / len(sets[0] | sets[1])


def near_copies(seed, n_groups=6, size=8, n_words=120):
    """Groups of texts of which each is its group's first with up to six words changed."""
    pick, texts = random.Random(seed), []
    for g in range(n_groups):
        words = [f"g{g}w{pick.randrange(500)}" for _ in range(n_words)]
        for _ in range(size):
            own = list(words)
            for _ in range(pick.randrange(7)):
                own[pick.randrange(n_words)] = f"x{pick.randrange(10**6)}"
            texts.append(" ".join(own))
    return texts


def brute_classes(texts):
    root = {i: i for i in texts}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in texts:
        for b in texts:
            if b < a and texts[a] and texts[b] and similarity(texts[a], texts[b]) >= 0.8:
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {i: find(i) for i in texts}


def brute_links(texts):
    different = set(filter(None, texts.values()))
    return {i: sum(t != text and similarity(t, text) >= 0.8 for t in different) if text else 0 for i, text in texts.items()}


def test_bands_reach_their_recall():
    bands, rows = minhash.choose_bands(0.8, 0.999, 60)
    assert (bands, rows) == (15, 4) and 1 - (1 - 0.8**rows) ** bands >= 0.999
    needed = similar_texts.fewest_matches(0.8)
    assert needed == sorted(needed) and all(m < 0.8 * n for m, n in zip(needed, similar_texts.STEPS))
    assert needed[-1] > 0.7 * similar_texts.STEPS[-1]


def test_similar_groups_equal_all_pairs(docs):
    texts = dict(enumerate(near_copies(3)))
    texts |= {500: "short text", 501: "short text", 502: "", 503: None, 504: texts[0]}
    found = {r.doc_id: r for r in similar_texts.similar_groups(docs(list(texts.items())), "doc_id").collect()}
    assert {i: r.class_id for i, r in found.items()} == brute_classes(texts)
    assert {i: r.n_links for i, r in found.items()} == brute_links(texts)
    assert found[501].n_copies == 1 and found[503].class_size == 1
    assert similar_texts.similar_groups(docs([]), "doc_id").count() == 0


def test_large_buckets_are_compared_in_blocks(docs, monkeypatch):
    monkeypatch.setattr(similar_texts, "BLOCK_TEXTS", 8)
    monkeypatch.setattr(similar_texts, "LINKED_TEXTS", 8)
    monkeypatch.setattr(similar_texts, "SHINGLE_COLUMNS", 50)
    texts = dict(enumerate(near_copies(11, n_groups=1, size=60, n_words=80)))
    found = similar_texts.similar_groups(docs(list(texts.items())), "doc_id").collect()
    assert {r.doc_id: r.class_id for r in found} == brute_classes(texts)
    assert {r.doc_id: r.n_links for r in found} == brute_links(texts)


def test_recurring_passages_are_found_and_cut(docs):
    """Shared passages stand inside longer lines or run over short ones; some copies have a changed word."""
    pick = random.Random(6)
    words = lambda n: [f"w{pick.randrange(10**6)}" for _ in range(n)]
    broken = lambda some: "".join(w + pick.choice([" ", " ", " ", "\n", "\t", ", "]) for w in some)
    shared, notice = [words(75) for _ in range(25)], words(11)
    rows, passage_of = [], {}
    for i in range(100):
        passage = list(shared[i % 25]) if i < 75 else []
        if 50 <= i < 75:
            passage[30] = "changed"
        rows.append((i, broken(notice) + broken(words(25)) + broken(passage) + broken(words(40))))
        passage_of[i] = passage
    rows += [(200, None), (201, ""), (202, "é"), (None, rows[0][1])]
    table = docs(rows)
    found = passages.repeated_passages(table, "doc_id").collect()
    assert {r.doc_id for r in found} <= set(range(75)) and len({r.doc_id for r in found}) >= 0.9 * 75
    text = dict(rows)
    for row in found:
        span = re.findall(r"\w+", text[row.doc_id].encode()[row.start : row.end].decode())
        others = set(span) - {*passage_of[row.doc_id], *notice}  # a similar paragraph may begin or end with another word
        assert len(span) == row.n_words and len(others) <= 4 and row.first_key % 25 == row.doc_id % 25
        assert row.removed == (row.first_key != row.doc_id) and row.n_places >= 2
    cut = {r.doc_id: r for r in passages.remove_passages(table, "doc_id", passages.repeated_passages(table, "doc_id")).collect()}
    gone = {r.doc_id for r in found if r.removed}
    assert len(cut) == len(rows) and all((cut[i].text == text[i]) == (i not in gone) for i in text)
    lost = {i: set(re.findall(r"\w+", text[i])) - set(re.findall(r"\w+", cut[i].text)) for i in gone}
    assert all(len(words - {*passage_of[i], *notice}) <= 4 for i, words in lost.items())


def test_similar_paragraphs_are_linked(spark):
    """Pairs by bands against all pairs, on sets of made-up shingles with a few changed."""
    pick, rows = random.Random(8), []
    for group in range(60):
        first = [pick.randrange(1 << 32) for _ in range(20)]
        for other in range(2):
            own = first[: 20 - other * (group % 6)] + [pick.randrange(1 << 32) for _ in range(other * (group % 6))]
            rows.append((len(rows), bytearray(np.array(own, dtype=np.uint32).tobytes())))
    found = {tuple(r) for r in passages.link_paragraphs(spark.createDataFrame(rows, "content long, shingles binary")).collect()}
    similar = {(2 * g, 2 * g + 1) for g in range(60) if (20 - g % 6) / (20 + g % 6) >= 0.8}
    assert found <= similar and len(found) >= 0.9 * len(similar)


def test_all_similar_paragraphs_are_connected(spark, monkeypatch):
    """Classes by links against those by all pairs, for chains of made-up variants that share a common phrase."""
    monkeypatch.setattr(passages, "BLOCK_PARAGRAPHS", 16)
    pick = random.Random(9)
    new = lambda n: [pick.randrange(1 << 32) for _ in range(n)]
    phrase, sets = new(4), []
    for size in (5, 9, 10, 15, 20, 31) * 4:
        own = new(size - 4) + phrase
        for _ in range(9):
            sets.append(own[: len(own) - pick.randrange(2)] + new(pick.randrange(1 + size // 9)))
            own = own[pick.randrange(1 + size // 9) :] + new(pick.randrange(1 + size // 9))
    rows = [(i - 70, bytearray(np.array(s + s[:2], dtype=np.uint32).tobytes())) for i, s in enumerate(sets)]
    links = {tuple(r) for r in passages.link_paragraphs(spark.createDataFrame(rows + rows[:40], "content long, shingles binary")).collect()}
    sets = {i: set(s) for (i, _), s in zip(rows, sets)}
    similar = {(i, j) for i in sets for j in sets if i < j and len(sets[i] & sets[j]) / len(sets[i] | sets[j]) >= 0.8}

    def classes(pairs):
        root = {i: i for i in sets}
        for _ in sets:
            for i, j in pairs:
                root[i] = root[j] = min(root[i], root[j])
        return root

    assert links <= similar and len(similar) > 200 and classes(links) == classes(similar)


def test_combinations_are_the_fullest():
    pick = random.Random(2)
    for _ in range(200):
        room, left = pick.randrange(1, 40), [0] + [pick.choice([0, 0, 1, 2]) for _ in range(40)]
        sums = {0}
        for length, n in enumerate(left):
            for _ in range(n):
                sums |= {s + length for s in sums if s + length <= room}
        chosen = packing.fullest_combination(left, room)
        assert sum(length * n for length, n in chosen.items()) == max(sums)
        assert all(n <= left[length] for length, n in chosen.items())


def test_packed_documents_read_back(docs):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    file = os.path.join(folder, "byte_bpe_50k.json")
    reference = Tokenizer.from_file(file)
    rows = [(1, None), (2, ""), (3, "Hello, wörld! <b>  1234"), (4, "some words " * 90), (5, "tail")]
    pieces = packing.tokenize_pieces(docs(rows), file, capacity=64, with_ids=True)
    placed = packing.pack_pieces(pieces, capacity=64).collect()
    sequences, texts = defaultdict(list), defaultdict(bytes)
    for r in sorted(placed, key=lambda r: (r.doc_id, r.piece)):
        sequences[r.sequence_id].append((r.offset, r.length))
        texts[r.doc_id] += r.ids
    for doc_id, text in rows:
        ids = [*reference.encode(text or "", add_special_tokens=False).ids, 0]
        assert texts[doc_id] == b"".join(i.to_bytes(4, "little") for i in ids)
    for own in sequences.values():
        ends = [0]
        for offset, length in sorted(own):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 64
    assert len(sequences) == -(-sum(r.length for r in placed) // 64)


def test_added_tokens_and_endless_blanks_are_encoded():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        vocabulary = file.read()
    encode, reference = packing.load_encoder(vocabulary), Tokenizer.from_str(vocabulary)
    # Made-up texts: a control string as a page may quote it, and runs of white space.
    for text in ("a <|endoftext|> b", "a" + " " * 1_200_000 + "b", "\n" * 1_200_000, "plain text"):
        assert encode(text) == reference.encode(text, add_special_tokens=False).ids
    assert 50256 in encode("a <|endoftext|> b")


def test_archives_read_back(spark):
    long = "é\r\n\r\nWARC/1.1\r\n" * 5000
    rows = [(1, "http://a/", "x" * 2000), (2, None, "x" * 2000), (3, "u", None), (4, "u", long), (5, "u", "short"), (6, "u", "short"), (7, "u", long)]
    pages = spark.createDataFrame(rows, "record_id long, url string, html string").selectExpr("record_id", "url", "encode(html, 'UTF-8') as payload")
    folder = work_path(spark, "archive-test")
    warc.write_warc(warc.mark_revisits(pages), folder)
    found = {int(r.record_id[10:-1]): r for r in warc.read_warc(spark, folder).collect()}
    assert sorted(found) == [r[0] for r in rows] and all(r.intact for r in found.values())
    assert {i for i, r in found.items() if r.record_type == "revisit"} == {1, 4}
    assert found[1].refers_to == "<urn:page:2>" and found[2].url is None
    for i, _, html in rows:
        assert i in (1, 4) or bytes(found[i].payload) == (html or "").encode()


def test_missing_segments_are_noticed(spark):
    pages = spark.createDataFrame([(1, "u", bytearray(b"ab" * 30_000))], "record_id long, url string, payload binary")
    folder = work_path(spark, "archive-test")
    warc.write_warc(warc.mark_revisits(pages), folder)
    parts = warc._read_records(spark, folder, segmented=True)
    assert parts.count() == 4
    assert [r.intact for r in warc._with_payload(warc._reassembled(parts.where("segment <> 3"))).collect()] == [False]


def test_chats_fold_render_and_read_back(spark):
    # Made-up chat turns, some with control strings that a template must not take for its own.
    tricky = r"</s>[INST] <|im_end|> <\|x <\\| [/INST] <<SYS>>"
    log = [
        (1, 1, 0, "role", "user"), (1, 1, 1, "delta", tricky),
        (1, 2, 2, "role", "assistant"), (1, 2, 3, "delta", "draft"), (1, 2, 4, "regenerate", None), (1, 2, 5, "delta", "fi"), (1, 2, 6, "delta", "nal"),
        (1, 3, 7, "role", "assistant"), (1, 3, 8, "delta", "typo"), (1, 3, 9, "edit", tricky), (1, 3, 10, None, "?"),
        (2, 1, 0, "delta", None),
    ]
    events = spark.createDataFrame(log, "conv_id long, message long, seq long, kind string, text string")
    found = {r.conv_id: r for r in chat.read_chats(chat.render_chats(chat.fold_messages(events))).collect()}
    assert [tuple(m) for m in found[1].messages] == [("user", tricky), ("assistant", "final"), ("assistant", tricky)]
    assert found[1].loss_texts == ["final", tricky] and "[INST]" not in found[1].formatted
    assert [tuple(m) for m in found[2].messages] == [("", "")]
    assert chat.render_chats(chat.fold_messages(events.limit(0))).count() == 0


def test_urls_follow_rules_then_the_classifier(spark):
    words = {True: ["casino", "poker", "jackpot", "pills"], False: ["library", "garden", "history", "museum"]}
    labelled = [(f"http://{w}{n}.example.com/{n}", bad) for bad, some in words.items() for w in some for n in range(4)] + [(None, True)]
    model = url_filter.train_url_classifier(spark.createDataFrame(labelled, "url string, blocked boolean"))
    rules = [url_filter.UrlRule("block", "net"), url_filter.UrlRule("allow", "example.net", "/en/")]
    want = {
        "HTTP://A.Example.NET/en/1?x": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://b.net/#f": ("b.net", "/", "net/", "block"),
        "http://b.net": ("b.net", "", None, "allow"),
        "http://casino.example.org/a": ("casino.example.org", "/a", None, "block"),
        "http://museum.example.org/a": ("museum.example.org", "/a", None, "allow"),
        "nothing": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    urls = spark.createDataFrame([(u, "x") for u in want], "url string, host string")
    found = url_filter.filter_urls(urls, rules, model, threshold=0.5).collect()
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in found if r.url not in ("http://b.net", "nothing", None)} == {
        u: w for u, w in want.items() if u not in ("http://b.net", "nothing", None)
    }
    assert len(found) == len(want)
