"""Text operators against plain Python versions, on made-up texts with odd rows."""

import random
import re
import zlib

import numpy as np
import pyarrow as pa

from tracecast.llm import decontaminate, language, lines, quality, textscan
from tracecast.llm.fm_index import FmIndex, suffix_array

ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "é"), (4, "é"), (5, "1 2 3 !!!"), (6, "x" * 200_000), (7, "a b " * 3000)]
WORDS = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")


def sentences(seed, n, size=60, vocabulary=40):
    pick = random.Random(seed)
    names = [f"w{i}" for i in range(vocabulary)]
    return [" ".join(pick.choice(names) for _ in range(size)) for _ in range(n)]


def test_scanner_finds_words_across_blocks_and_texts():
    texts = ["Ab c", None, "c", "é" * (textscan.BLOCK_BYTES // 2 + 5) + " tail", "", "AB"]
    data, bounds = textscan.text_bytes(pa.array(texts))
    words = textscan.alphanumeric_scanner().scan(data, bounds)
    assert words.text.tolist() == [0, 0, 2, 3, 3, 5]
    assert words.hash[0] == words.hash[5] and words.hash[1] == words.hash[2]
    assert len(set(words.hash.tolist())) == 4


def test_index_finds_every_occurrence():
    text = np.append(np.random.default_rng(1).integers(0, 4, 500), 0)
    assert suffix_array(np.array([2, 1, 2, 1])).tolist() == [3, 1, 2, 0]
    index = FmIndex(text, 4)
    for phrase in ([1], [2, 3], [1, 1, 2]):
        lo, hi = index.search(np.array([phrase]))
        found = sorted(index.locate(np.arange(lo[0], hi[0])).tolist())
        assert found == [i for i in range(len(text)) if text[i : i + len(phrase)].tolist() == phrase]


def test_contamination_equals_window_search(spark, docs):
    texts = sentences(1, 30)
    items = [("7", texts[0][:90]), ("7", texts[0][:90]), ("b", "w1 w2"), (None, texts[1]), ("e", None), ("f", "")]
    rows = [*ODD, *[(100 + i, t) for i, t in enumerate(texts)]]
    table = spark.createDataFrame(items, "item_id string, text string")
    windows = {}
    for item, text in items:
        words = WORDS.findall((text or "").lower())
        n = min(13, len(words))
        for i in range(len(words) - n + 1 if n else 0):
            windows.setdefault(tuple(words[i : i + n]), set()).add(item or "")
    want = []
    for doc_id, text in rows:
        words, found = WORDS.findall((text or "").lower()), set()
        hit = [False] * len(words)
        for n in {len(w) for w in windows}:
            for i in range(len(words) - n + 1):
                if own := windows.get(tuple(words[i : i + n])):
                    found |= own
                    hit[i : i + n] = [True] * n
        want.append((doc_id, len(words), sum(hit), sorted(found), sum(hit) > 0 and 20 * sum(hit) >= len(words)))
    for block in (decontaminate.BLOCK_CHARS, 50):  # one pass and several
        got = decontaminate.find_test_passages(docs(rows), table, block_chars=block)
        assert "n.words" in got.columns
        found = [(r.doc_id, r.n_words, r.n_hit, r["items"], r.contaminated) for r in got.collect()]
        assert sorted(found) == sorted(want)
        for row in got.where("n_hit > 0").collect():
            assert sum(len(WORDS.findall(row.text[s.start : s.end])) for s in row.spans) == row.n_hit
    empty = decontaminate.find_test_passages(docs(rows), table.limit(0))
    assert empty.where("contaminated or n_hit > 0").count() == 0
    assert decontaminate.find_test_passages(docs([]), table).count() == 0


def test_languages_of_pure_mixed_and_empty_texts(spark, docs):
    english = ["the weather of this morning was bright and the children went out", "there is nothing that they would rather have than this"]
    german = ["das wetter war heute morgen schön und die kinder gingen hinaus", "es gibt nichts was sie lieber hätten als dieses hier"]
    learned = spark.createDataFrame([("en", t) for t in english] + [("de", t) for t in german] + [(None, "zzz")], "lang string, text string")
    model = language.train_language_model(learned)
    assert model.names == ["de", "en"]
    rows = [*ODD, (20, "the children went out this morning"), (21, "die kinder gingen heute hinaus"), (22, f"{english[0]} kinder")]
    found = {r.doc_id: r for r in language.identify_languages(docs(rows), model).collect()}
    assert [found[i].lang_pred for i in (1, 2, 3, 5, 20, 21, 22)] == ["und", "und", "und", "und", "en", "de", "en"]
    assert found[1].score == 0 and all(0 <= r.score <= 1 for r in found.values())
    nothing = language.train_language_model(learned.limit(0))
    assert {r.lang_pred for r in language.identify_languages(docs(rows), nothing).collect()} == {"und"}


def test_held_out_language_accuracy(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/documents.parquet").where("lang is not null").select("doc_id", "text", "lang").collect()
    part = {r.doc_id: zlib.crc32(str(r.doc_id).encode()) % 4 == 2 for r in rows}
    table = spark.createDataFrame(rows)
    learned = table.where(table.doc_id.isin([i for i, out in part.items() if not out]))
    found = language.identify_languages(table, language.train_language_model(learned)).collect()
    tested = [r.lang == r.lang_pred for r in found if part[r.doc_id]]
    assert sum(tested) >= 0.95 * len(tested)


def test_quality_statistics_and_threshold(spark, docs):
    text = "a b c a b c\nline one here\nline one here\n \n \nx# |é|"
    rows = [*ODD, (30, text)]
    model = quality.train_quality_model(spark.createDataFrame([("good words here", True), ("### $$$", False)], "text string, trusted boolean"))
    found = {r.doc_id: r for r in quality.measure_quality(docs(rows), model).collect()}
    assert [found[30][c] for c in quality.STATISTICS] == [14, len(re.sub(r"\s", "", text)), 3, 1, 12]
    assert [found[1][c] for c in quality.STATISTICS] == [0, 0, 0, 0, 0] and found[1].score == 0
    assert found[7].n_repeat_words == 6000 and found[6].word_chars == 200_000
    scores = spark.createDataFrame([(-2.0, False), (-1.5, False), (0.1, True), (0.2, True)], "score double, good boolean")
    assert -1.5 < quality.choose_threshold(scores) <= 0.1
    assert quality.choose_threshold(scores.where("good")) < -20


def test_shared_lines_go_and_copies_stay_whole(spark):
    notice = "All rights are reserved here"
    own = [f"page {i} says something of its own\n{notice}\nok" for i in range(12)]
    copy = "the same long text stands on every site of them all"
    rows = [(i, t, f"s{i}") for i, t in enumerate(own)] + [(100 + i, copy, f"s{i}") for i in range(12)] + [(200, None, None), (201, "", "s1")]
    table = spark.createDataFrame(rows, "doc_id long, text string, site string")
    found = {r.doc_id: r for r in lines.remove_shared_lines(table, "site", min_sites=12, min_words=3).collect()}
    assert found[3].text == "page 3 says something of its own\nok" and found[3].n_removed == 1
    assert found[105].text == copy and found[200].text is None and found[201].text == "" and len(found) == len(rows)
    assert lines.remove_shared_lines(table, "site", min_sites=13, min_words=3).where("n_removed > 0").count() == 0


def test_short_pages_lose_shared_lines_too(spark):
    """Columns may have any name, and near copies of a spread document keep their lines."""
    notice, story = "All rights are reserved here by us", ["long lines tell", "a story that", "many sites copy", "word for word"]
    rows = [(i, f"page {i} says quite a lot of things of its own, and more\n{notice}\nMenu", f"s{i}") for i in range(12)]
    rows += [(50, f"Menu\n{notice}\nhi", "s1")] * 2 + [(100 + i, "\n".join([*story, f"seen by {i}"]), f"s{i}") for i in range(12)]
    table = spark.createDataFrame([(*row, 1, "x", 0) for row in rows], "doc_id long, text string, site string, places int, `row key` string, n_removed int")
    found = lines.remove_shared_lines(table, "site").collect()
    assert len(found) == len(rows) and [(r.text, r.n_removed, r.places, r["row key"]) for r in found if r.doc_id == 50] == [("hi", 2, 1, "x")] * 2
    left = {r.doc_id: r.text for r in found}
    assert left[3] == "page 3 says quite a lot of things of its own, and more" and left[105] == "\n".join([*story, "seen by 5"])


def test_cut_passages(spark):
    rows = [("a benchmark b", [(2, 11)]), ("éé x yy", [(0, 2), (5, 7)]), ("all", []), (None, [])]
    table = spark.createDataFrame(rows, "text string, spans array<struct<start: long, end: long>>")
    assert [r.text for r in decontaminate.cut_passages(table).collect()] == ["a \n b", "\n x \n", "all", None]


def test_unknown_languages_gain_nothing(spark):
    pick = random.Random(4)
    made = lambda letters, n: " ".join("".join(pick.choices(letters, k=5)) for _ in range(n))
    known = [("xx", made("abcde", 200)) for _ in range(20)] + [("yy", made("fghij", 200)) for _ in range(20)]
    model = language.train_language_model(spark.createDataFrame(known, "lang string, text string"))
    texts = [made("abcde", 30), made("fghij", 4), made("привет", 30), made("uvwxz", 30), "12", None]
    found = language.identify_languages(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "n int, text string"), model)
    gain = [r.gain for r in found.orderBy("n").collect()]
    assert min(gain[:2]) > 0 > max(gain[2:4]) and gain[4:] == [0.0, 0.0]
