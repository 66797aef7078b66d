"""All five stages on made-up documents, of which each stage has something to do with."""

import os
import random

import corpus_pipeline
from tracecast.session import materialize


def test_each_stage_does_its_part(spark, tmp_path):
    pick = random.Random(3)
    prose = lambda n: " ".join("".join(pick.choices("aeinorst", k=pick.randrange(2, 8))) for _ in range(n))
    item = prose(16)
    texts = {i: prose(400) + "\nSubscribe to our letter" for i in range(30)}
    texts |= {40: None, 41: "12 34", 42: " ".join("".join(pick.choices("бгджзй", k=5)) for _ in range(80))}
    texts |= {50: texts[3], 51: texts[4].replace(" ", "  ", 5), 60: f"{prose(30)} {item}", 61: f"{prose(400)} {item} {prose(300)}"}
    rows = [(i, text, "xx" if i < 20 else None, f"site{i}", len(text or "")) for i, text in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = []
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, str(tmp_path)), "test-stage")
        kept.append({r.doc_id: r for r in docs.collect()})
    language, lines, copies, passages, packed = kept
    assert set(texts) - set(language) == {40, 41, 42}
    assert set(lines) == set(language) and not any("Subscribe" in r.text for r in lines.values())
    assert set(lines) - set(copies) == {50, 51}
    assert set(copies) - set(passages) == {60} and item not in passages[61].text
    assert all(r.n_chars == len(r.text) for r in passages.values())
    assert set(packed) == set(passages) and "sequence_id" in docs.columns and os.environ["TOKENIZER_DIR"]
