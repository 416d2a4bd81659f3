"""Which documents the stages of the corpus pipeline keep."""

import random

import corpus_pipeline
import numpy as np
from tokenizers import Tokenizer

from edgebook.llm.tokenizer_files import tokenizer_path


def test_readable_documents_stay_without_language_labels(spark):
    rows = [(1, "some words", None), (2, "λόγος", None), (3, "12 !", None), (4, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in corpus_pipeline.keep_readable(spark, docs, "").collect()) == [1, 2]


def test_texts_without_words_have_no_repeats_to_lose(spark):
    passage = " ".join(f"p{i}" for i in range(13))
    docs = spark.createDataFrame([(1, passage), (2, passage), (3, ""), (4, " \n"), (5, None)], "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()) == [1, 3, 4, 5]


def test_whole_pipeline_keeps_extra_columns_and_clean_texts(spark, scratch):
    random.seed(12)
    words = [f"word{i}" for i in range(900)]

    def text(k):
        return " ".join(random.choices(words, k=k)) + "."

    passage, item = text(40), text(30)
    # Made-up documents: 1 is a near copy of 0, 2 and 3 share a passage, 4 holds a benchmark item, 5 has no letter.
    texts = [text(120), None, f"{text(30)} {passage}", f"{passage} {text(30)}", f"{text(20)} {item} {text(20)}", "12 !", text(50)]
    texts[1] = texts[0] + " more"
    rows = [(i, t, "en", f"s{i}", len(t), f"u{i}", i * 0.5) for i, t in enumerate(texts)]
    names = ["doc_id", "text", "lang", "source", "n_chars", "meta.url", "source `url`"]
    docs = spark.createDataFrame(rows, names)
    spark.createDataFrame([("i", item)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch).cache()
        assert docs.columns == names
        kept[name] = {r[0]: tuple(r) for r in docs.collect()}
    assert set(kept["language identification"]) == {0, 1, 2, 3, 4, 6}
    assert set(kept["near duplicates"]) == {0, 2, 3, 4, 6}
    assert not set(passage.split()[:13]) <= set(kept["repeated passages"][3][1].split())
    final = kept["benchmark decontamination"]
    assert item not in final[4][1] and final[4][2:4] == ("en", "s4") and final[4][5:] == ("u4", 2.0)
    assert all(final[i] == rows[i] for i in (0, 2, 6))
    coded = {r.doc_id: r for r in corpus_pipeline.STAGES[-1][1](spark, docs, scratch).collect()}
    library = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    assert all(np.frombuffer(coded[i].ids, "<u4").tolist() == library.encode(final[i][1], add_special_tokens=False).ids for i in final)
