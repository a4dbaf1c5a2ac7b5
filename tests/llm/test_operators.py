"""Each corpus operator against a brute-force version on small rows that the tests build."""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from policy_mart.llm import decontaminate, labelled, mixture, quality, repeats, simhash, token_counts, token_files, topk, toxicity

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
SCHEMA = "doc_id long, text string"


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with copied passages, repeated words, nulls and blanks."""
    chance = random.Random(3)
    pool = ["".join(chance.choice("abcdé") for _ in range(chance.randrange(1, 5))) for _ in range(300)]
    rows = [(-4, None), (-3, ""), (-2, " \n"), (-1, "one"), (0, "de " * 60)]
    for doc_id in range(1, 80):
        words = [chance.choice(pool) for _ in range(chance.randrange(0, 90))]
        copied = (chance.choice(rows)[1] or "").split()
        begin = chance.randrange(len(copied) + 1)
        words[len(words) // 2 : len(words) // 2] = copied[begin : begin + chance.randrange(60)]
        rows.append((doc_id, " ".join(words)))
    return rows


@pytest.mark.parametrize(("window", "parts"), [(20, None), (3, None), (3, 61)])
def test_repeated_passages(spark, texts, window, parts, monkeypatch):
    if parts:
        monkeypatch.setattr(repeats, "parts_for", lambda docs: parts)
    seen, expected = set(), {}
    for doc_id, text in sorted(texts):
        words, gone = (text or "").split(), set()
        for at in range(len(words) - window + 1):
            run = tuple(words[at : at + window])
            gone |= set(range(at, at + window)) if run in seen else set()
            seen.add(run)
        expected[doc_id] = (" ".join(word for at, word in enumerate(words) if at not in gone), len(words), len(gone))
    got = repeats.remove_repeats(spark.createDataFrame(texts, SCHEMA), window).collect()
    assert {r.doc_id: (r.text, r.n_words, r.n_removed) for r in got} == expected


@pytest.mark.parametrize(("window", "block"), [(13, 16 << 20), (4, 300)])
def test_benchmark_overlap(spark, texts, window, block, monkeypatch):
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", block)
    items = [(number, (text or "")[:200].upper() if number % 3 else text) for number, (_, text) in enumerate(texts[::9])] + [(1, "one"), (2, None)]
    split = lambda text: re.findall(r"[a-z0-9\x80-\U0010ffff]+", re.sub("[A-Z]", lambda letter: letter[0].lower(), text or ""))
    windows = {(str(item), tuple(words[at : at + window])) for item, text in items for words in [split(text)] if words for at in range(max(1, len(words) - window + 1))}
    expected = {}
    for doc_id, text in texts:
        words, hit, found = split(text), set(), set()
        for item, run in windows:
            for at in range(len(words) - len(run) + 1):
                if tuple(words[at : at + len(run)]) == run:
                    hit |= set(range(at, at + len(run)))
                    found.add(item)
        expected[doc_id] = (len(words), len(hit), sorted(found), len(hit) > 0 and 20 * len(hit) >= len(words))
    docs = spark.createDataFrame(texts, SCHEMA).selectExpr("*", "doc_id AS n_words")
    found = decontaminate.benchmark_overlap(docs, spark.createDataFrame(items, "item_id long, text string"), window)
    assert {r.doc.doc_id: (r.n_words, r.n_hit, r.item_ids, r.contaminated) for r in found.collect()} == expected


@pytest.mark.parametrize("item", [1, None])
def test_short_benchmark_text_does_not_cut_a_longer_match(spark, item):
    words = [f"w{at}" for at in range(20)]
    benchmark = spark.createDataFrame([(item, " ".join(words[:14])), (item, "w0 w1"), (item, "w2 w3")], "item_id long, text string")
    docs = spark.createDataFrame([(1, " ".join(words))], SCHEMA)
    found = decontaminate.benchmark_overlap(docs, benchmark).first()
    assert ([(match.start, match.length) for match in found.matches], found.n_hit) == ([(0, 14)], 14)


def test_fingerprints_and_groups(spark, texts):
    def plain(text):
        words = (text or "").split()
        runs = [" ".join(words[at : at + 3]) for at in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
        return sum(1 << bit for bit in range(64) if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes))

    rows = texts + [(1000 + doc_id, text) for doc_id, text in texts[::2]] + texts[-2:]
    prints = {doc_id: plain(text) for doc_id, text in rows}
    group = {doc_id: doc_id for doc_id in prints}
    for _ in prints:
        changed = False
        for one in prints:
            least = min(group[other] for other in prints if (prints[one] ^ prints[other]).bit_count() <= 2)
            changed |= least < group[one]
            group[one] = min(least, group[one])
        if not changed:
            break
    docs = spark.createDataFrame(rows, SCHEMA)
    got = simhash.near_duplicates(docs).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in got} == {doc_id: (prints[doc_id], group[doc_id]) for doc_id in prints}
    assert {r.doc_id for r in simhash.without_near_duplicates(docs).collect()} == set(group.values())


def test_lookups_of_near_fingerprints_are_not_broadcast(spark):
    """They are many times as many as the fingerprints, whose size is all that Spark knows."""
    prints = spark.range(40).select((F.col("id") * 8).alias("print"))
    pairs = simhash.near_pairs(prints)
    assert {(min(r), max(r)) for r in pairs.collect()} == {(8 * a, 8 * b) for a in range(40) for b in range(a + 1, 40) if (a ^ b).bit_count() <= 2}
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()


def test_documents_are_not_broadcast_to_find_their_groups(spark):
    docs = spark.createDataFrame([(at, f"text {at // 2}") for at in range(20)], SCHEMA)
    found = simhash.near_duplicates(docs)
    assert {(r.doc_id, r.component_id) for r in found.collect()} == {(at, at // 2 * 2) for at in range(20)}
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_one_row_stays_per_group_of_near_duplicates(spark):
    """Ids repeat or are missing; the texts are made up for the test."""
    one, two, three = ("red green blue", "salt pepper", "north south east west")
    rows = [(5, one), (5, one), (5, one), (None, one), (None, two), (None, two), (7, three), (7, "up down"), (None, "up down"), (None, "left right")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    kept = [(r.doc_id, r.text) for r in simhash.without_near_duplicates(docs).collect()]
    assert len(kept) == 4
    assert {(5, one), (None, two), (None, "left right")} < set(kept)
    assert [doc_id for doc_id, _ in kept].count(7) == 1
    groups = {(r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert groups == {(5, 5), (None, 5), (None, None), (7, 7), (None, 7)}


def test_tokens_counted_once_and_read_back(spark, texts, tmp_path, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_files, "SHARD_IDS", 500)
    tokenizer = Tokenizer.from_file(TOKENIZER)
    ids = {doc_id: tokenizer.encode(text or "", add_special_tokens=False).ids for doc_id, text in texts}
    docs = spark.createDataFrame(texts, SCHEMA)
    for part in (docs.where("doc_id % 2 = 0"), docs):
        counts = token_counts.token_counts(part, TOKENIZER, str(tmp_path / "cache")).collect()
        assert {r.doc_id: r.n_tokens for r in counts} == {r.doc_id: len(ids[r.doc_id]) for r in part.collect()}
    token_files.write_token_files(docs, TOKENIZER, str(tmp_path / "files"))
    start, expected = 0, []
    for doc_id in sorted(ids):
        written = ids[doc_id] + [0]
        expected.append((doc_id, start, len(written), zlib.crc32(np.array(written, "<u4").tobytes())))
        start += len(written)
    found = token_files.read_token_files(spark, str(tmp_path / "files"))
    assert sorted(map(tuple, found.collect())) == expected
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = token_files.read_token_files(spark, str(tmp_path / "files"))._jdf.queryExecution().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_boundaries_give_single_and_all_ends():
    chance = random.Random(5)
    for _ in range(50):
        ends = np.cumsum([chance.choice([0, 1, 5, 300, 70_000]) for _ in range(chance.randrange(0, 1500))], dtype=np.int64)
        edges = token_files.Boundaries.of(ends)
        assert edges.ends().tolist() == ends.tolist()
        assert all(edges.end_of(at) == ends[at] for at in range(0, len(ends), 41))


def test_nearest_vectors(spark):
    """Also with ids that several vectors share, of which one is a query twice and one has two different query vectors."""
    chance = np.random.default_rng(1)
    vectors = [(at, chance.normal(size=6).tolist()) for at in range(300)] + [(300 + at, [0.5] * 6) for at in range(40)]
    vectors += [vectors[20], vectors[21], (40, chance.normal(size=6).tolist())]
    odd = [(900, None), (901, [1.0, None]), (902, [float("nan")] * 6), (903, [float("inf")] * 6)]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>")
    whole = [(vec_id, np.floor(np.array(vector, np.float32).astype(float) * 64)) for vec_id, vector in vectors]
    expected = []
    for query, asked in {(vec_id, tuple(vector)) for vec_id, vector in whole if vec_id % 20 == 0}:
        scores = sorted((-int(np.array(asked) @ vector), vec_id) for vec_id, vector in whole if vec_id != query)
        expected += [(query, rank, vec_id, -score) for rank, (score, vec_id) in enumerate(scores[:20], 1)]
    assert sorted(map(tuple, topk.nearest(table, table.where("vec_id % 20 = 0")).collect())) == sorted(expected)


def test_lists_rule_out_nearly_all_vectors():
    chance = np.random.default_rng(2)
    vectors = np.floor(chance.normal(size=(4000, 32)) * 8)
    lists = np.argsort(-vectors, axis=0, kind="stable")
    own = np.eye(4000, 30, dtype=bool)
    left = topk.still_qualifying(vectors, lists, vectors[:30], own, 20)
    assert left.mean() <= topk.RESOLVED
    for query in range(30):
        scores = np.where(own[:, query], -np.inf, vectors @ vectors[query])
        assert left[scores >= np.partition(scores, 3980)[3980], query].all() and not left[query, query]


def test_mixture_meets_targets_and_limits(spark):
    rows = [(at, "w " * (at % 30), None if at % 7 == 0 else "big" if at % 3 else f"s{at % 4}") for at in range(3000)]
    docs = spark.createDataFrame(rows, SCHEMA + ", source string").selectExpr("*", "1 AS size", "2 AS copies")
    mixed = mixture.mixture(docs).collect()
    total = sum(r.size for r in mixed)
    for source in {r.source for r in mixed}:
        mine = [r for r in mixed if r.source == source]
        assert {r.source_size for r in mine} == {sum(r.size for r in mine)}
        assert mine[0].target <= 2 * mine[0].source_size
        assert abs(sum(r.size * r.times for r in mine) - mine[0].target) <= 30
    assert abs(sum({r.source: r.target for r in mixed}.values()) - 1.5 * total) < 1e-6 * total
    assert mixture.mix(docs).count() == sum(r.times for r in mixed)


def test_mixture_takes_part_of_equal_rows(spark):
    rows = [(1, "w " * 10, "a")] * 600 + [(at, "w " * 10, "a" if at % 2 else "b") for at in range(2, 602)]
    docs = spark.createDataFrame(rows, SCHEMA + ", source string")
    for share in (0.1, 0.3, 0.5, 0.7, 1.3):
        mixed = mixture.mixture(docs, (3, 1), share).collect()
        for source in "ab":
            mine = [r for r in mixed if r.source == source]
            assert abs(sum(r.size * r.times for r in mine) - mine[0].target) <= 10
    taken = sorted((r.doc_id, r.times) for r in mixed for _ in range(r.times))
    assert sorted(r.doc_id for r in mixture.mix(docs, (3, 1), share).collect()) == [doc_id for doc_id, _ in taken]


@pytest.mark.parametrize(("train", "score", "label", "least"), [(quality.train_quality, quality.quality, "quality", 0.97), (toxicity.train_toxicity, toxicity.toxicity, "toxic", 0.95)])
def test_held_out_accuracy(spark, data_root, train, score, label, least):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{name}.parquet") for name in ("documents", "labels"))
    held_out = labelled.remainder("doc_id", 5) == 0
    model = spark.sparkContext.broadcast(train(docs, labels.where(~held_out)))
    scored = docs.select("doc_id", score(model, "text").alias("score")).join(labels.where(held_out), "doc_id").collect()
    assert np.mean([(r.score >= 0.3) == (r[label] == 1) for r in scored]) >= least


def test_runs_that_shared_a_cache_count_each_document_once(spark, texts, tmp_path):
    docs, cache = spark.createDataFrame(texts, SCHEMA), tmp_path / "cache"
    first = sorted(map(tuple, token_counts.token_counts(docs, TOKENIZER, str(cache)).collect()))
    folder = str(next(cache.iterdir()))
    # What a second run would have added, had it started before the first one ended.
    spark.read.parquet(folder).write.parquet(str(tmp_path / "again"))
    spark.read.parquet(str(tmp_path / "again")).write.mode("append").parquet(folder)
    assert sorted(map(tuple, token_counts.token_counts(docs, TOKENIZER, str(cache)).collect())) == first


def test_repeated_labelled_documents_count_once(spark):
    docs = spark.createDataFrame([(1, "made up")] * 500 + [(2, "other"), (3, None), (3, "text")], SCHEMA)
    labels = spark.createDataFrame([(1, 1), (1, 0), (2, 0), (3, 0), (4, None)], "doc_id long, quality int")
    sample, share = labelled.labelled_sample(docs, labels, "quality", 10)
    assert sorted(map(tuple, sample.collect())) == [(1, "made up", 1), (2, "other", 0), (3, "text", 0)] and share == pytest.approx(1 / 3)


def test_words_that_are_toxic_only_together(spark):
    """Made-up texts: each of the two words is as frequent in toxic as in other texts."""
    chance = random.Random(2)
    rows = []
    for doc_id in range(1200):
        one = chance.random() < 0.5
        other = one if doc_id % 2 else not one
        rows.append((doc_id, " ".join([f"w{chance.randrange(200)}" for _ in range(20)] + ["dirty"] * one + ["folks"] * other), doc_id % 2))
    docs = spark.createDataFrame(rows, SCHEMA + ", toxic int")
    model = spark.sparkContext.broadcast(toxicity.train_toxicity(docs.where("doc_id < 900"), docs.select("doc_id", "toxic")))
    scored = docs.where("doc_id >= 900").select("toxic", toxicity.toxicity(model, "text").alias("score")).collect()
    assert np.mean([(row.score >= 0.5) == (row.toxic == 1) for row in scored]) >= 0.98


def test_most_held_out_toxic_texts_are_found(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{name}.parquet") for name in ("documents", "labels"))
    held_out = labelled.remainder("doc_id", 4) == 2
    model = spark.sparkContext.broadcast(toxicity.train_toxicity(docs, labels.where(~held_out)))
    scored = docs.join(labels.where(held_out & F.col("toxic").isNotNull()), "doc_id").select("toxic", (toxicity.toxicity(model, "text") >= 0.3).alias("found")).collect()
    assert np.mean([row.found for row in scored if row.toxic]) >= 0.85
    assert np.mean([row.found for row in scored if not row.toxic]) <= 0.01


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA + ", source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert repeats.remove_repeats(docs).count() == 0
    assert simhash.near_duplicates(docs).count() == 0
    assert mixture.mix(docs).count() == 0
    assert token_counts.token_counts(docs, TOKENIZER).count() == 0
    assert decontaminate.decontaminate(docs, spark.createDataFrame([], "item_id long, text string")).count() == 0
    assert topk.nearest(*[spark.createDataFrame([], "vec_id long, embedding array<float>")] * 2).count() == 0
    unlabelled = spark.sparkContext.broadcast(quality.train_quality(docs, labels)), spark.sparkContext.broadcast(toxicity.train_toxicity(docs, labels))
    some = spark.createDataFrame([(1, None), (2, "")], SCHEMA)
    assert {tuple(r) for r in some.select(quality.quality(unlabelled[0], "text"), toxicity.toxicity(unlabelled[1], "text")).collect()} == {(0.5, 0.5)}
