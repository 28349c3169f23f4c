"""Every corpus operator against a plain version of itself, over small made-up texts."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from slopewise.llm import compression, decontamination, language, language_model, line_duplicates, mixing, near_duplicates, personal_data, token_counts
from slopewise.llm.packets import unpack

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, lang string, source string, bucket string, size int, found int"


def sentence(draw: random.Random, n: int) -> str:
    return " ".join("".join(draw.choices("abcdeéß", k=draw.randint(2, 7))) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Prose, copies, near copies, shared passages and lines, odd and empty texts; all made up."""
    draw = random.Random(3)
    base = ["\n".join(sentence(draw, draw.randint(3, 40)) for _ in range(6)) for _ in range(12)]
    copies = [base[0], base[0], base[1].replace(base[1][40:46], "other", 1), base[2] + "\n" + base[3], base[4][30:] + base[5][:200]]
    lines = [base[6].split("\n")[0][:-2] + "x.", base[7].split("\n")[1] + "\n" + sentence(draw, 30)]
    odd = [None, "", " \n\t", "word", "a b", "é" * 60, "ab" * 3000, "a  b   c \n\n d<|endoftext|> e", "1" * 70]
    return base + copies + lines + odd


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, ("xx", "yy")[i % 2], ("s1", None, "s0")[i % 3], "clash", 1, 2) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def by_id(frame) -> dict:
    rows = frame.collect()
    assert len({r.doc_id for r in rows}) == len(rows)
    return {r.doc_id: r for r in rows}


def test_word_statistics_and_compression(docs, texts):
    got = by_id(compression.compression_quality(docs))
    for i, text in enumerate(texts):
        words = WORDS.findall(text or "")
        triples = list(zip(words, words[1:], words[2:], strict=False))
        repeated = {at + k for at, t in enumerate(triples) if triples.count(t) > 1 for k in range(3)}
        assert (got[i].n_words, got[i].word_chars, got[i].n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert not (got[i].kept and got[i].base_failed)
        lines = [line for line in (text or "").split("\n") if WORDS.search(line)]
        assert (got[i].n_symbols, got[i].n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)))


def test_a_bad_stretch_fails_wherever_it_stands(spark):
    draw = random.Random(5)
    vocabulary = sentence(draw, 700).split()
    # Prose and encoded bytes, both made up for the test.
    prose = [" ".join(draw.choices(vocabulary, k=k)) for k in (600, 900, 1500, 3000)]
    encoded = base64.b64encode(draw.randbytes(3072)).decode()
    texts = prose + [p + " " + encoded for p in prose] + [encoded + " " + p for p in prose] + [p + " again" * 900 for p in prose]
    got = by_id(compression.compression_quality(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")))
    assert [i for i in got if got[i].kept] == list(range(len(prose)))


def shingles(text: str | None, n: int) -> set:
    words = [w.lower() for w in WORDS.findall(text or "")]
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} or ({tuple(words)} if words else set())


@pytest.mark.parametrize("cell", [2_000_000, 60])
def test_near_duplicates_equal_all_pairs(docs, texts, cell):
    """With tiny cells, families are compared block by block and must come out the same."""
    got = by_id(near_duplicates.near_duplicates(docs, near_duplicates.ForestSettings(shingle=4, cell_shingles=cell)))
    sets, root = [shingles(t, 4) for t in texts], list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    root[a] = min(root[a], root[b])
    assert [got[i].component_id for i in range(len(texts))] == root
    assert [got[i].n_shingles for i in range(len(texts))] == list(map(len, sets))


def distance(a: bytes, b: bytes) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_duplicate_lines_equal_all_pairs(docs, texts):
    cleaned, counts, seen = by_id(line_duplicates.remove_duplicate_lines(docs)), by_id(line_duplicates.count_duplicate_lines(docs)), []
    for i, text in enumerate(texts):
        left = []
        for line in (text or "").split("\n"):
            data = line.encode()
            again = len(data) >= 24 and any(abs(len(x) - len(data)) <= 2 and distance(x, data) <= 2 for x in seen)
            seen += [data] if len(data) >= 24 else []
            left += [] if again else [line]
        assert cleaned[i].text == (None if text is None else "\n".join(left))
        assert counts[i].n_repeated + counts[i].n_similar == len((text or "").split("\n")) - len(left)
    assert cleaned[0].bucket == "clash"


def test_lines_of_one_name_but_another_proof_are_no_repeats():
    name, proof = np.array([7, 7, 7], np.uint64), np.array([1, 2, 1], np.uint64)
    packets = line_duplicates._settled(name, proof, np.array([4, 5, 6]), np.zeros(3, np.int64), 1)
    gone = [unpack(data, line_duplicates.KINDS[kind])[0].tolist() for _, kind, data in packets if kind == line_duplicates.GONE]
    assert gone == [[6]]


def test_personal_data_and_learned_contexts(spark):
    """All identifiers here are made up for the test."""
    certain = [f'x token = "{hashlib.sha1(str(i).encode()).hexdigest()}" y' for i in range(5)]
    rows = ['see token = "short-4711" now', "mail a.b@c.example.org or +1 (555) 010-9999", "at 10.0.0.1 and 300.1.1.1", "card 4111 1111 1111 1111", None, "é no data 12"]
    got = by_id(personal_data.personal_data(spark.createDataFrame(list(enumerate(rows + certain)), "doc_id bigint, text string")))
    assert [got[i].spans for i in range(6)] == ["secret:13:23", "email:5:22,phone:26:43", "ip:3:11", "card:5:24", "", ""]
    assert all(got[i].n_secret == 1 for i in range(6, 11))


def test_language_is_learned_from_text(spark):
    draw = random.Random(5)
    rows = [(i, " ".join("".join(draw.choices(("abcde", "vwxyz", "klmno")[i % 3], k=5)) for _ in range(30)), ("a", "v", "k")[i % 3]) for i in range(90)]
    docs = spark.createDataFrame([*rows, (90, None, None), (91, "12 !", None)], "doc_id bigint, text string, lang string")
    model = language.fit_language_model(language.ngram_counts(docs.where("lang is not null and doc_id < 60")))
    got = by_id(language.predict_language(docs, model))
    assert [got[i].lang_pred for i in range(60, 92)] == [r[2] for r in rows[60:]] + ["und", "und"]
    empty = language.fit_language_model(language.ngram_counts(docs.where("false")))
    assert {r.lang_pred for r in language.predict_language(docs, empty).collect()} == {"und"}


def test_language_counts_do_not_depend_on_the_partitions(docs):
    """N-grams never span two texts, whichever texts a task reads together."""
    once, often = (language.ngram_counts(docs.repartition(n, "doc_id")) for n in (1, 9))
    assert once.keys() == often.keys() and all((once[x] == often[x]).all() for x in once)


def test_spliced_token_counts_equal_the_library(texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, counter = Tokenizer.from_file(path), token_counts.TokenCounter(path, chunk=50, overlap=4)
    for text in [t or "" for t in texts] + [" ".join(t for t in texts if t), "x" * 500 + " y" * 90 + "   " * 60]:
        assert counter.count(text) == len(library.encode(text, add_special_tokens=False).ids)


def test_source_targets_equal_pouring_in_small_steps(spark):
    """Words are poured by weight into sources that still have room, a little at a time."""
    sizes = {"a": 10, "b": 400, "c": 90, "d": 0, "\U0001f600": 700, "\uffee": 30, None: 2}
    order = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None]
    weight = {s: (5.0, 2.0, 1.0)[i % 3] for i, s in enumerate(order)}
    level, total = dict.fromkeys(order, 0.0), sum(sizes.values())
    while (left := total - sum(level.values())) > 1e-6:
        room = [s for s in order if level[s] < 3 * sizes[s]]
        for s in room:
            level[s] = min(3 * sizes[s], level[s] + left / 50 * weight[s] / sum(weight[x] for x in room))
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size bigint")
    got = {r.source: r.target for r in mixing.source_targets(table).collect()}
    assert got == pytest.approx(level, abs=0.01)


def test_mix_meets_targets(docs, texts):
    rows = mixing.mix_sources(docs).collect()
    total = sum(len(WORDS.findall(t or "")) for t in texts)
    assert sum(r.size for r in rows) == total and len(rows) == len(texts)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1 and own[0].target <= 3 * own[0].source_size
    assert all(r.taken <= 3 * r.size for r in rows)
    mixed = mixing.mixed_corpus(docs).collect()
    assert sum(len(WORDS.findall(r.text)) for r in mixed) == sum(r.taken for r in rows)


def test_benchmark_leaks(spark, docs, texts):
    words = texts[8].split()
    items = [(0, " ".join(words[5:40])), (1, "nothing like this is in any of the texts at all"), (2, None), (3, "")]
    found = decontamination.benchmark_leaks(docs, spark.createDataFrame(items, "item_id bigint, text string")).collect()
    assert [(r.doc_id, r.item_id, r.similarity, r.first_word) for r in found] == [(8, 0, 1.0, 5)]


def test_benchmark_leaks_equal_every_window(spark, docs, texts):
    """Items are passages with a word changed, dropped or added; all windows of an item's length are compared."""
    draw, items = random.Random(8), []
    for i, text in enumerate(t for t in texts[:12] for _ in range(3)):
        words = text.split()
        low, size = draw.randrange(len(words) - 45), draw.randrange(25, 45)
        own = words[low : low + size]
        own[draw.randrange(size) :][: i % 3] = ["changed"] * draw.randrange(2)
        items.append((i, " ".join(own)))

    def grams(words: list[str]) -> Counter:
        return Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))

    want = {}
    for doc, text in enumerate(texts):
        words = [w.lower() for w in WORDS.findall(text or "")]
        for item, passage in items:
            own = passage.lower().split()
            windows = [grams(words[i : i + len(own)]) for i in range(max(1, len(words) - len(own) + 1))]
            best = max((w & grams(own)).total() / (w | grams(own)).total() for w in windows)
            if best >= 0.8:
                want[doc, item] = best
    found = decontamination.benchmark_leaks(docs, spark.createDataFrame(items, "item_id int, text string")).collect()
    assert len(want) > 20 and {(r.doc_id, r.item_id): r.similarity for r in found} == pytest.approx(want)


def test_short_benchmark_items_are_found_whole(spark):
    texts = ["one Two three two three", "three two one", "two", None, "", "two three two three four"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    items = spark.createDataFrame([(1, "two THREE"), (2, "two"), (3, "two three two three"), (4, " "), (5, "Two three two three four")], "item_id int, text string")
    want = {(d, i, found[0]) for d, t in enumerate(texts) for i, item in items.collect() if item.split()
            for words, own in [((t or "").lower().split(), item.lower().split())]
            if (found := [at for at in range(len(words)) if words[at : at + len(own)] == own])}
    leaks = decontamination.benchmark_leaks(docs, items).collect()
    assert {(r.doc_id, r.item_id, r.first_word) for r in leaks} == want and len(leaks) == len(want)
    assert {r.item_id for r in decontamination.benchmark_leaks(docs, items, least_words=4).collect()} == {3, 5}


def test_language_model_prefers_what_it_has_seen(spark, docs, texts):
    got = by_id(language_model.score_texts(docs, docs.where("doc_id < 12")))
    seen = {w.lower() for t in texts[:12] for w in WORDS.findall(t)}
    for i, text in enumerate(texts):
        words = [w.lower() for w in WORDS.findall(text or "")]
        assert (got[i].n_tokens, got[i].n_known) == (len(words) + 1, sum(w in seen for w in words) + 1)
        assert got[i].score < 0 and got[i].base_score < 0
