"""Encoding, packing, token files, languages and shards on small documents, odd ones among them."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from dailyseries.llm import encoding, language, packing, sharding, token_files
from dailyseries.llm.words import TextEncoder, load_tokenizer, vocabulary
from dailyseries.session import new_work_dir

# Made-up documents: null, empty, repeated, spaces of many kinds, special tokens as text, and a long one.
TEXTS = ["One two, three. One two, three.", None, "", "  a  b  c　d \r\n\t e ", "x<|endoftext|> it's 3.14,5 ÉTÉ à la", "漢字 漢字。 \U0001F600 ok",
         "word " * 6000, "One two, three. One two, three.", "!!! 123 ---"]
SCHEMA = "doc_id long, text string, ids string, length string"


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(i, t, "extra", "extra") for i, t in enumerate(TEXTS)], SCHEMA)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_words_give_the_ids_of_whole_texts(name):
    rng = random.Random(5)
    made = ["".join(rng.choice("aB.,' \n\t é 漢'sx1<|") for _ in range(rng.randrange(60))) for _ in range(500)]
    texts = [t or "" for t in TEXTS] + made
    encoder = TextEncoder(vocabulary(name), remembered=50)
    ids, bounds = encoder.encode(pa.array(texts))
    for text, a, b in zip(texts, bounds, bounds[1:]):
        assert ids[a:b].tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids, text


def test_encode_and_decode(spark, documents):
    tokenizer = load_tokenizer(vocabulary("word_bpe_49k.json"))
    rows = encoding.decode_documents(encoding.encode_documents(documents, vocabulary("word_bpe_49k.json")), vocabulary("word_bpe_49k.json")).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(TEXTS)))
    for r in rows:
        assert r["ids"] == tokenizer.encode(TEXTS[r["doc_id"]] or "", add_special_tokens=False).ids
        assert r["text"] == tokenizer.decode(r["ids"], skip_special_tokens=False)
    assert encoding.encode_documents(documents.where("false"), vocabulary("word_bpe_49k.json")).count() == 0


def test_plan_is_best_fit_decreasing():
    rng = random.Random(3)
    lengths = [rng.randrange(1, 101) for _ in range(2000)]
    moves = packing.best_fit_plan({n: lengths.count(n) for n in set(lengths)}, 100)
    filled, placed = defaultdict(list), defaultdict(int)
    for length, _, pieces, first, offset in moves:
        placed[length] += pieces
        for i in range(pieces):
            filled[first + i].append((offset, length))
    assert all(placed[n] == lengths.count(n) for n in set(lengths))
    for spans in filled.values():
        spans.sort()
        assert [o for o, _ in spans] == [sum(n for _, n in spans[:i]) for i in range(len(spans))]
        assert sum(n for _, n in spans) <= 100
    rooms = []  # the same rule, one piece at a time
    for n in sorted(lengths, reverse=True):
        fits = [r for r in rooms if r >= n]
        if fits:
            rooms.remove(min(fits))
        rooms.append((min(fits) if fits else 100) - n)
    assert len(filled) == len(rooms)


def test_packed_pieces_hold_all_ids(spark, documents):
    tokenizer = load_tokenizer(vocabulary("byte_bpe_50k.json"))
    rows, places = packing.packed_pieces(documents, vocabulary("byte_bpe_50k.json"), 512).collect(), defaultdict(list)
    for r in rows:
        ids = tokenizer.encode(TEXTS[r["doc_id"]] or "", add_special_tokens=False).ids + [0]
        assert r["ids_crc32"] == zlib.crc32(np.array(ids[r["start"]:r["start"] + r["length"]], "<u4").tobytes())
        assert r["piece"] == 0 or r["length"] == 512
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    for spans in places.values():
        assert all(o == sum(n for p, n in spans if p < o) for o, _ in spans) and sum(n for _, n in spans) <= 512
    assert packing.packed_pieces(documents.where("false"), vocabulary("byte_bpe_50k.json")).count() == 0


def test_token_files_come_back_in_order(spark, documents):
    folder, path = new_work_dir(spark, "test-tokens"), vocabulary("word_bpe_49k.json")
    token_files.write_token_files(documents, path, folder, 2)
    tokenizer, start = load_tokenizer(path), 0
    for r in sorted(token_files.read_token_files(spark, folder).collect(), key=lambda r: r["doc_id"]):
        ids = tokenizer.encode(TEXTS[r["doc_id"]] or "", add_special_tokens=False).ids + [2]
        assert (r["start"], np.frombuffer(r["ids"], "<u4").tolist()) == (start, ids)
        start += len(ids)


def test_blocks_hold_ids_of_any_size():
    ids = np.concatenate([np.arange(70000), np.full(999, 7)])
    (doc_ids, counts, back), = token_files.decode_blocks(token_files.encode_block(np.array([5, -1]), np.array([70000, 999]), ids) + b"\n")
    assert (back == ids).all() and doc_ids.tolist() == [5, -1] and counts.tolist() == [70000, 999]


def test_languages_are_told_apart(spark):
    # Made-up languages: each prefers its own letters.
    rng = random.Random(1)
    made = lambda letters: " ".join("".join(rng.choice(letters) for _ in range(5)) for _ in range(40))
    rows = [(i, made("abcde" if i % 2 else "cdefg"), "xx" if i % 2 else "yy") for i in range(200)]
    learned = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    asked = [(i, made("abcde" if i % 2 else "cdefg")) for i in range(100)] + [(100, None), (101, ""), (102, "12 !"), (102, "12 !")]
    got = language.predict(spark.createDataFrame(asked, "doc_id long, text string"), language.learn(learned)).collect()
    assert len(got) == len(asked)
    right = [r["lang_pred"] == ("xx" if r["doc_id"] % 2 else "yy") for r in got if r["doc_id"] < 100]
    assert sum(right) >= 95
    assert all((r["lang_pred"], r["score"]) == ("und", 0.0) for r in got if r["doc_id"] >= 100)
    assert language.learn(learned.where("false")) is None


def test_shards_are_even_and_keep_groups_whole(spark):
    rng = random.Random(2)
    rows = [(i, f"g{i % 300}", rng.randrange(1, 1000)) for i in range(1200)] + [(2000, None, 5), (2001, None, None)]
    got = sharding.deal(spark.createDataFrame(rows, "id long, group string, size long"), 7).collect()
    shards, sizes = defaultdict(set), defaultdict(int)
    for r in got:
        shards[r["group"]].add(r["shard"])
        sizes[r["shard"]] += r["size"] or 0
    assert len(got) == len(rows) and all(len(s) == 1 for s in shards.values())
    assert max(sizes.values()) - min(sizes.values()) < 200
