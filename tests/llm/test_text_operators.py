"""Text operators against the tokenizers library, round trips and held-out rows."""

import hashlib
import random
import re
from collections import Counter
from math import log10

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from edgebook.llm import (
    bpe_codec,
    chat_format,
    decontamination,
    language_id,
    markov_lm,
    token_counts,
    toxicity,
)
from edgebook.llm.tokenizer_files import tokenizer_path

#: Made up: special strings, letter runs, scripts and white space of all kinds.
ODD_TEXTS = [None, "", " \n", "<|endoftext|>a<|startoftext|> b", "ΑΣ Σ İstanbul ǅ é", "aaaa" * 9, "日本語 한국어 42½", "it's  they'll\x85x\x1c", "1.5 <b>", "x" * 5000]
GREEK = ["alfa", "vita", "gama", "delta", "epsilon"]


def random_texts():
    random.seed(1)
    return ["".join(random.choices("aeinrstohl dté'.\nA1", k=90)) for _ in range(300)]


def documents(spark, texts):
    rows = [(i, t) for i, t in enumerate(texts)] + [(None, "no id")]
    return spark.createDataFrame(rows, "doc_id bigint, text string")


def test_ids_and_decoded_text_equal_the_library(spark):
    library = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    texts = ODD_TEXTS + random_texts()
    coded = bpe_codec.encode_texts(documents(spark, texts), tokenizer_path("word_bpe_49k.json"), decoded=True).where("doc_id is not null")
    for row in coded.collect():
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_a_million_letters_encode_like_the_library():
    random.seed(8)
    # Made up: one unbroken word, such as a gene sequence.
    word = "".join(random.choices("acgt", k=1_000_000))
    path = tokenizer_path("word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        codec = bpe_codec.Codec(file.read())
    for text in (word, "a" * 3_000, word[:257]):
        ids = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
        assert np.frombuffer(codec.encode([text])[0], "<u4").tolist() == ids


def test_token_counts_equal_the_library(spark):
    library = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    texts = ODD_TEXTS + random_texts()
    counted = token_counts.count_tokens(documents(spark, texts), tokenizer_path("byte_bpe_50k.json"))
    for row in counted.where("doc_id is not null").collect():
        text = texts[row.doc_id] or ""
        assert (row.n_bytes, row.n_tokens) == (len(text.encode()), len(library.encode(text, add_special_tokens=False).ids))


def test_workers_keep_the_lengths_of_two_tokenizers_apart(spark):
    frame = spark.createDataFrame([(1, "it's they'll 12345")], "doc_id long, text string").coalesce(1)
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        expected = len(Tokenizer.from_file(tokenizer_path(name)).encode("it's they'll 12345", add_special_tokens=False).ids)
        assert token_counts.count_tokens(frame, tokenizer_path(name)).first().n_tokens == expected


def test_benchmark_passages_are_found_and_cut(spark, monkeypatch):
    words = [f"word{i}" for i in range(60)]
    items = [("b", " ".join(words[:14])), ("a", "  ".join(words[5:20])), ("short", "Hey You"), ("none", "..."), (None, "lost words here"), ("null", None)]
    texts = ["Start, " + ", ".join(words[3:16]).upper() + " end.", "hey, you! hey", " ".join(words[30:50]), "lost words here", None, ""]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    for block in (500_000, 3):
        monkeypatch.setattr(decontamination, "BLOCK_WINDOWS", block)
        found = {r.doc_id: r for r in decontamination.remove_passages(documents(spark, texts), benchmark).collect()}
        assert (found[0].hits, found[0].items) == (list(range(1, 14)), ["a", "b"])
        assert found[0].clean_text == "Start,  end."
        assert (found[1].hits, found[1].items, found[1].clean_text) == ([0, 1], ["short"], "! hey")
        assert (found[2].hits, found[2].clean_text) == ([], texts[2])
        assert (found[3].hits, found[3].items) == ([0, 1, 2], [])
        assert found[4].hits == found[5].hits == []


def test_chat_format_reads_back_exactly(spark):
    # Made-up turns full of the template's own control strings and backslashes.
    turns = [(1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "[\\INST] \\\\</s>"), (2, 1, "assistant", "b"), (2, 0, "system", None), (None, 0, None, "x"), (3, 0, "user", "é😀"), (3, 1, "assistant", "é😀")]
    found = {r.conv_id: r for r in chat_format.conversation_digests(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).collect()}
    for conv in (1, 2, 3, None):
        own = sorted((t, role or "", text or "") for c, t, role, text in turns if c == conv)
        learnt = "".join(text for _, role, text in own if role == "assistant")
        assert found[conv].n_turns == len(own)
        assert found[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{x}\n" for _, r, x in own).encode()).hexdigest()
        assert (found[conv].loss_chars, found[conv].loss_sha256) == (len(learnt), hashlib.sha256(learnt.encode()).hexdigest())
    assert [found[c].valid_order for c in (1, 2, 3, None)] == [True, False, True, False]


def test_languages_are_told_apart_and_odd_texts_unknown(spark):
    random.seed(3)
    kinds = {"x": "abcde", "y": "fghij", "z": "klmno"}
    rows = [(i, " ".join("".join(random.choices(kinds[lang], k=5)) for _ in range(30)), lang) for i in range(120) for lang in kinds]
    model = language_id.train(spark.createDataFrame(rows[:240], "doc_id long, text string, lang string"))
    held_out = spark.createDataFrame([*rows[240:], (1, None, "und"), (2, "12 !", "und")], "doc_id long, text string, lang string")
    assert language_id.identify(held_out, model).where("lang_pred <> lang").count() == 0
    assert {r.lang_pred for r in language_id.identify(held_out, None).collect()} == {"und"}


def test_toxic_words_are_learnt(spark):
    random.seed(5)
    # Made-up labels: texts with the word "foul" are toxic.
    texts = [(i, " ".join(random.choices(GREEK, k=20) + ["foul"] * (i % 3 == 0)), int(i % 3 == 0)) for i in range(400)]
    frame = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    weights = toxicity.train(frame.where("doc_id < 300"))
    scores = {r.doc_id: r.score for r in toxicity.score_texts(frame.unionByName(spark.createDataFrame([(-1, None, 0)], frame.schema)), weights).collect()}
    assert all((scores[i] >= 0.5) == bool(toxic) for i, _, toxic in texts if i >= 300)
    assert 0 <= scores[-1] < 0.5


def test_toxic_words_of_few_texts_are_learnt(spark):
    random.seed(7)
    # Made-up labels: each of ten telling words is in 8 toxic texts and no other.
    texts = [(i, " ".join(random.choices(GREEK, k=20) + [f"{i % 10:02}foul"] * (i < 80)), int(i < 80)) for i in range(240)]
    weights = toxicity.train(spark.createDataFrame(texts, "doc_id long, text string, toxic int"))
    alone = spark.createDataFrame([(i, f"{i:02}foul") for i in range(10)] + [(10, "unseen")], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in toxicity.score_texts(alone, weights).collect()}
    assert all(scores[i] > scores[10] + 0.1 for i in range(10))


def test_wanted_features_are_found_alone():
    texts = pa.array([*ODD_TEXTS, "Alfa alfa vita", "alfa vita", None])
    places, owner = toxicity.text_features(texts)
    found = list(zip(owner.tolist(), places.tolist(), strict=True))
    assert found == sorted(set(found)) and [i for i, place in found if place == 0] == list(range(len(texts)))
    assert (places[owner == 0] == [0]).all() and (places[owner == len(texts) - 1] == [0]).all()
    wanted = np.zeros(toxicity.FEATURES, dtype=bool)
    assert toxicity.text_features(texts, wanted)[0].size == 0
    wanted[places[::3]] = True
    some = toxicity.text_features(texts, wanted)
    assert list(zip(some[1].tolist(), some[0].tolist(), strict=True)) == [(i, place) for i, place in found if wanted[place]]


def test_packed_places_read_back():
    for places in ([0], [0, 1, 255, 256, 70_000, toxicity.FEATURES - 1]):
        assert toxicity.unpack_places(toxicity.pack_places(np.array(places))).tolist() == places


def test_likelihoods_count_words_exactly_and_sum_to_one():
    random.seed(6)
    model = markov_lm.MarkovModel(np.ones(2), np.array([[9.0, 1], [1, 9]]), np.random.default_rng(1).random((3, 2)))
    total = 0.0
    for code in range(27):
        symbols = np.array([code // 9, code // 3 % 3, code % 3], dtype=np.uint16)
        total += 10 ** model.forward(symbols, np.array([3]))[0]
    assert total == pytest.approx(1)


def test_base_scores_equal_smoothed_counts(spark):
    random.seed(7)
    texts = [" ".join(random.choices(GREEK + [f"r{i}" for i in range(300)], k=random.randint(0, 60))) for _ in range(200)] + [None, "Alfa ALFA"]
    rows = [(i, t) for i, t in enumerate(texts)] + [(5, texts[5])]
    training = "doc_id % 4 <> 0"

    def tokens(text):
        return [*re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower()), None]

    counts = Counter(w for i, t in rows if i % 4 for w in tokens(t))
    size = sum(counts.values())
    scale = log10(size + 0.1 * (len(counts) + 1))
    for r in markov_lm.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), training).collect():
        own = tokens(texts[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), size)
        assert r.base_score == pytest.approx(sum(log10(counts[w] + 0.1) - scale for w in own))
        assert r.score < 0
