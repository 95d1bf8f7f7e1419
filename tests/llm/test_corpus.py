"""Packing, mixing and neighbour search on small made-up tables."""

from __future__ import annotations

import os
import random

import numpy as np
from tokenizers import Tokenizer

from marketflow.llm.corpus_stages import keep_known_languages, pack_documents
from marketflow.llm.mixing import MOST_PASSES, count_words, mix_sources, shard_quotas, source_targets
from marketflow.llm.neighbours import QUERY_BLOCK, beam_search, build_graph, nearest_vectors
from marketflow.llm.packing import TOKENIZER_FILE, encode_text, pack_pieces, plan_sequences, tokenize_documents
from marketflow.llm.storage import stored

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), TOKENIZER_FILE)


def test_ids_equal_those_of_whole_texts():
    whole = Tokenizer.from_file(PATH)
    for text in ["a   b \n\n c\t\td", "  x  y z ", "it's 12 34.5\r\n \r\nx", "", "é\x1c x  y", "   x"]:
        assert np.frombuffer(encode_text(text, PATH), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_plans_use_every_piece_once():
    draw = random.Random(3)
    for _ in range(200):
        room, counts = draw.choice([10, 30, 100]), {}
        for _ in range(draw.randint(0, 60)):
            length = draw.randint(1, room)
            counts[length] = counts.get(length, 0) + draw.randint(1, 3)
        used: dict[int, int] = {}
        for times, held in plan_sequences(counts, room):
            assert times > 0 and sum(length * each for length, each in held) <= room
            for length, each in held:
                used[length] = used.get(length, 0) + times * each
        assert used == counts


def test_plans_need_no_more_sequences_than_best_fit():
    draw = random.Random(4)
    for _ in range(500):
        room, counts, rooms = draw.choice([10, 20, 50]), {}, []
        for _ in range(draw.randint(1, 14)):
            length = draw.randint(1, room)
            counts[length] = counts.get(length, 0) + draw.randint(1, 2)
        for length in sorted((x for x, n in counts.items() for _ in range(n)), reverse=True):
            best = min((r for r in rooms if r >= length), default=room)
            if best in rooms:
                rooms.remove(best)
            rooms.append(best - length)
        assert sum(times for times, _ in plan_sequences(counts, room)) <= len(rooms)
    assert plan_sequences({400: 1, 350: 1}) == [(1, [(400, 1), (350, 1)])]


def test_packed_pieces_rebuild_the_texts(spark):
    rows = [(i, "word " * (i * 7)) for i in range(40)] + [(50, None), (51, ""), (7, "word " * 49)]
    pieces = tokenize_documents(spark.createDataFrame(rows, "doc_id long, text string"), PATH, capacity=64)
    packed = pack_pieces(stored(pieces, "pieces"), 64).collect()
    sequences: dict[int, list] = {}
    for row in packed:
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for held in sequences.values():
        held.sort()
        assert [a for a, _ in held] == [sum(n for _, n in held[:i]) for i in range(len(held))] and sum(n for _, n in held) <= 64
    whole = b"".join(bytes(r.ids) for r in sorted(packed, key=lambda r: r.piece) if r.doc_id == 39)
    assert whole == encode_text(rows[39][1], PATH) + np.array([2], "<u4").tobytes()
    assert pack_pieces(stored(pieces.limit(0), "pieces"), 64).count() == 0


def test_sequences_hold_the_tokens_of_all_documents(spark):
    rows = {i: f"text {i} " * (i * 90) for i in range(12)}
    packed = pack_documents(spark.createDataFrame(list(rows.items()), "doc_id long, text string"), PATH).collect()
    assert all(len(r.ids) == 4 * r.length for r in packed)
    for i, text in rows.items():
        whole = b"".join(bytes(r.ids) for r in sorted(packed, key=lambda r: r.piece) if r.doc_id == i)
        assert whole == encode_text(text, PATH) + np.array([2], "<u4").tobytes()


def test_texts_without_any_label_stay(spark):
    rows = [(1, "some text", None), (2, "é", None), (3, "12 !", None), (4, None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in keep_known_languages(table).collect()} == {1, 2}


def test_very_short_texts_stay(spark):
    rows = [(1, "the cat sat on the mat and the dog ran", "en"), (2, "Q.", None), (3, "!", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in keep_known_languages(table).collect()} == {1, 2}


def test_targets_stop_at_three_times_a_source():
    assert source_targets({"a": 100, "b": 100, None: 1}) == {"a": 66.0, "b": 132.0, None: 3.0}
    assert source_targets({"a": 0}) == {"a": 0.0} and source_targets({}) == {}


def test_shards_share_out_all_blocks():
    blocks = np.array([5, 0, 40, 17])
    shares = [shard_quotas(i, 7, blocks) for i in range(7)]
    for source, total in enumerate(blocks):
        taken = [x for first, n in shares for x in range(first[source], first[source] + n[source])]
        assert sorted(taken) == list(range(total))


def test_mix_comes_near_its_targets(spark):
    rows = [(i, ("a", "a", "a", "b", None)[i % 5], "w " * (i % 40)) for i in range(2000)] + [(9999, "a", None)]
    docs = stored(count_words(spark.createDataFrame(rows, "doc_id long, source string, text string")).drop("text"), "sizes")
    taken: dict = {}
    mixed = mix_sources(docs).collect()
    assert len(mixed) == len(rows) and max(len(r.shards) for r in mixed) <= MOST_PASSES
    for row in mixed:
        taken.setdefault(row.source, [row.target, 0])[1] += row["size"] * len(row.shards)
    assert all(abs(words - target) <= 40 for target, words in taken.values())


def test_neighbours_include_copies_and_skip_odd_vectors(spark):
    draw = np.random.default_rng(2)
    vectors = draw.normal(size=(400, 8)).astype("float32").astype(float)
    vectors[100:160] = vectors[100]
    rows = [(i, x.tolist()) for i, x in enumerate(vectors)] + [(1000, None), (1020, [0.0] * 8), (1040, [float("nan")] * 8), (1060, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found: dict[int, list] = {}
    for row in nearest_vectors(table, table.where("vec_id % 20 = 0"), 10).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append(row.vec_id)
    hits = 0
    for i in range(0, 400, 20):
        order = np.lexsort((np.arange(400), -np.round(vectors @ vectors[i], 9)))
        hits += len(set(order[order != i][:10].tolist()) & set(found[i]))
    assert set(found) == set(range(0, 400, 20)) and hits >= 0.9 * 10 * len(found)


def test_queries_are_answered_by_several_tasks(spark):
    draw = np.random.default_rng(2)
    rows = [(i, draw.normal(size=8).tolist()) for i in range(3 * QUERY_BLOCK)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    plan = nearest_vectors(table, table, 3)._jdf.queryExecution().toString()
    assert "RoundRobinPartitioning(3), REPARTITION_BY_NUM" in plan.replace("roundrobin", "RoundRobin").replace("partitioning", "Partitioning")


def test_a_tight_group_is_found_from_elsewhere():
    draw = np.random.default_rng(6)
    points = draw.normal(size=(2000, 16)).astype(np.float32)
    points[:100] = 9 + points[:100] / 1000
    edges, start = build_graph(points)
    found, near = beam_search(points, edges, start, points[:50], 30)
    true = np.sort(((points[:50, None] - points[None, :100]) ** 2).sum(2), axis=1)
    assert (found[:, :10] < 100).all() and np.isclose(near[:, 5], true[:, 5], atol=1e-3).all()
