"""Near duplicates, benchmark leaks, repeated passages, mixes and shards, against brute force and laws."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from huddle.functions.components import connected_components
from huddle.llm import decontamination, jaccard_join, line_dedup, mixing, sharding

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string, kept int"


def corpus(spark, n=120, seed=1):
    """Made-up documents: random words, exact and edited copies, and odd rows."""
    rng = random.Random(seed)
    texts = []
    for i in range(n):
        if i % 3 and texts:
            words = rng.choice(texts).split()
            for _ in range(rng.randrange(4)):
                words[rng.randrange(len(words))] = f"e{rng.randrange(99)}"
            texts.append(" ".join(words))
        else:
            texts.append(" ".join(f"w{rng.randrange(500)}" for _ in range(rng.randrange(3, 150))))
    texts += ["", None, " \n", "one", "ONE", "a b c d e", "w1 " * 20_000]
    rows = [(i, t, None, None if i % 7 == 0 else f"s{i % 3}", len(t or ""), "x", i) for i, t in enumerate(texts)]
    return rows, spark.createDataFrame(rows, SCHEMA)


def shingle_set(text):
    words = WORD.findall((text or "").lower())
    width = min(5, len(words))
    return {tuple(words[k:k + width]) for k in range(len(words) - width + 1)} if words else set()


def test_near_duplicates_equal_brute_force(spark):
    for seed in (1, 2):
        rows, docs = corpus(spark, seed=seed)
        sets = {r[0]: shingle_set(r[1]) for r in rows}
        group = {i: i for i in sets}
        for a in sets:
            for b in sets:
                if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    low, high = sorted((group[a], group[b]))
                    group = {i: low if g == high else g for i, g in group.items()}
        found = jaccard_join.near_duplicates(docs).collect()
        assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == {
            (i, len(s), group[i]) for i, s in sets.items()} and len(found) == len(rows)


def test_components_of_chains(spark):
    ids = list(range(1000))
    descending = [(i + 1, i) for i in ids]
    random.Random(4).shuffle(ids)
    shuffled = [(a + 5000, b + 5000) for a, b in zip(ids, ids[1:])]
    links = spark.createDataFrame(descending + shuffled + [(7, 7)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links, "a", "b").collect()}
    assert found == {**{i: 0 for i in range(1001)}, **{i + 5000: 5000 for i in range(1000)}}


def test_leaks_equal_brute_force(spark):
    rng = random.Random(6)
    items = [[f"b{rng.randrange(300)}" for _ in range(length)] for length in (5, 14, 14, 30, 45, 60, 60)]
    docs = []
    for i in range(60):
        item, words = rng.choice(items), [f"w{rng.randrange(300)}" for _ in range(rng.randrange(80))]
        passage = list(item)
        for _ in range(rng.choice([0, 0, 1, 1, 2])):
            passage[rng.randrange(len(passage))] = "edit"
        at = rng.randrange(len(words) + 1)
        docs.append((i, " ".join(words[:at] + passage + words[at:]).upper() + "."))
    # Items of equal length that overlap, and quotes that start in one and contain another.
    source = [f"c{k}" for k in range(320)]
    items += [source[at:at + 128] for at in range(0, 193, 64)]
    docs += [(60 + k, " ".join(["w1", *source[at:at + length], "w2"]))
             for k, (at, length) in enumerate([(40, 153), (1, 200), (64, 128), (100, 156), (0, 320), (90, 110)])]
    docs += [(100, None), (101, ""), (102, docs[0][1]), (102, docs[0][1])]
    bench = [(k, ", ".join(item)) for k, item in enumerate(items)] + [(50, None), (51, "too short"), (0, ", ".join(items[0]))]
    found = decontamination.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                                       spark.createDataFrame(bench, "item_id long, text string"))
    expected = {}
    for i, text in docs:
        words = re.findall(r"[a-z0-9]+", (text or "").lower())
        runs = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        for k, item in enumerate(items):
            own = Counter(tuple(item[j:j + 5]) for j in range(len(item) - 4))
            best = 0
            for start in range(len(runs)):
                here = Counter(runs[start:start + len(item) - 4])
                best = max(best, sum((own & here).values()) / sum((own | here).values()))
            if best >= 0.75:
                expected[i, k] = best
    similarity = {(r.doc_id, r.item_id): r.similarity for r in found.collect()}
    assert similarity.keys() == expected.keys()
    assert all(0.75 <= similarity[pair] <= best + 1e-9 for pair, best in expected.items())


def test_repeated_passages(spark):
    passage = "".join(f"shared line {k} with some words in it\n" for k in range(40))
    docs = [(i, f"own start {i}\n{passage}own end {i}", 1) for i in range(5)]
    docs += [(5, None, 1), (6, "", 1), (7, "alone\nhere", 1), (None, passage, 1)]
    found = {r.doc_id: r for r in line_dedup.remove_repeated_passages(
        spark.createDataFrame(docs, "doc_id long, text string, place int")).collect()}
    assert len(found) == len(docs) and found[0].text == docs[0][1] and found[None].text == passage
    for i in range(1, 5):
        assert len(found[i].text) < len(passage) / 4
        assert f"own start {i}" in found[i].text and f"own end {i}" in found[i].text
    assert (found[5].text, found[6].text, found[7].text) == (None, "", "alone\nhere")


def test_short_passages_between_different_neighbours(spark):
    # Made-up lines: passages of one to four lines, each with other lines around it in every document.
    long = " ".join(f"word{k}" for k in range(60))
    passages = [[long], ["a one", "a two"], ["b one", "", "b two", "b three"], ["c one", "c two", long + " c", "c four"]]
    rng, docs, kept = random.Random(7), [], []
    for i in range(12):
        lines, own = [f"start {i}"], [f"start {i}"]
        for k in rng.sample(range(4), 4):
            around = [f"own {i} {k}", "common", f"end {i} {k}"]
            lines += passages[k] + around
            own += (passages[k] if i == 0 else []) + around
        docs.append((i, "\n".join(lines)))
        kept.append("\n".join(own))
    docs += [(12, passages[1][0] + "\nother"), (12, "\n".join(["x", *passages[1], "y"]))]
    kept += ["x\ny", docs[12][1]]
    found = line_dedup.remove_repeated_passages(spark.createDataFrame(docs, "doc_id long, text string"), min_words=4).collect()
    assert sorted((r.doc_id, r.text) for r in found) == sorted(zip([i for i, _ in docs], kept))
    assert {r.removed_chunks for r in found if 0 < r.doc_id < 12} == {4}


def test_short_common_lines_stay(spark):
    # Made-up code: functions that end in the same two lines, and texts that share a pair of lines.
    texts = [f"def f{i}() {{\n  for (;;) {{\n    work({i});\n    }}\n}}" for i in range(4)]
    texts += ["X\nA", "X\nA\nB", "A\nB", "A\nB"]
    found = line_dedup.remove_repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [r.text for r in found.orderBy("doc_id").collect()] == texts
    assert found.agg(F.sum("removed_chunks")).first()[0] == 0
    assert line_dedup.remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_removed_passages_stand_whole_elsewhere(spark):
    # Made-up lines: passages, and parts of them, between other lines; equal texts; one very long line.
    rng = random.Random(11)
    passages = [[" ".join(f"p{p}l{k}w{w}" for w in range(20)) for k in range(24)] for p in range(4)]
    texts = []
    for i in range(60):
        lines = [f"start {i}"]
        for p in rng.sample(range(4), 2):
            first = rng.choice([0, 0, 0, 6])
            lines += passages[p][first:rng.choice([24, 24, first + 12])] + [f"own {i} {p} {w}" for w in range(3)]
        texts.append("\n".join(lines))
    texts += [texts[3], texts[3], "long " * 200_000, "long " * 200_000, "one\n" + "long " * 200_000]
    found = line_dedup.remove_repeated_passages(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    left = [r.text for r in found]
    assert left[60:62] == ["", ""] and sum(len(t) > 900_000 for t in left) == 1
    together = "\n\n".join(left)
    for passage in passages:
        assert "\n".join(passage) in together
        copies = sum(t.count(line) for t in left for line in passage)
        assert copies < 0.2 * sum(t.count(line) for t in texts for line in passage)
    for i, text in enumerate(texts[:60]):
        assert [line for line in text.split("\n") if line.startswith(("own", "start"))] == [
            line for line in left[i].split("\n") if line.startswith(("own", "start"))]


def test_shards_are_even_and_keep_equal_texts_together(spark):
    rng = random.Random(8)
    rows = [(i, "x" * rng.randrange(200)) for i in range(3000)] + [(i, "hot" * 30) for i in range(3000, 5000)]
    rows += [(None, None), (None, None), (1, "dup"), (1, "dup")]
    docs = spark.createDataFrame([(i, t, "old") for i, t in rows], "doc_id long, text string, shard string")
    found = sharding.assign_shards(docs, shards=6).collect()
    loads, slots, homes = Counter(), {}, {}
    for r in found:
        loads[r.shard] += len(r.text or "") + 8
        slots.setdefault(r.shard, []).append(r.slot)
        homes.setdefault(r.text, set()).add(r.shard)
    assert len(found) == len(rows) and set(loads) == set(range(6))
    assert max(loads.values()) < 1.05 * sum(loads.values()) / 6
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(h) == 1 for text, h in homes.items() if text != "hot" * 30)
    assert sharding.assign_shards(docs.limit(0)).count() == 0


def test_targets_and_permutations():
    assert mixing.targets([100, 100, 100], [3, 1, 2]).tolist() == [200, 250 / 3, 500 / 3]
    assert mixing.targets([], []).tolist() == []
    for size in (1, 2, 5, 64, 1000):
        index = np.arange(size)
        image = mixing.permuted(index, np.full(size, size), np.full(size, 9))
        assert sorted(image.tolist()) == index.tolist()
    counts = mixing.draw_counts(np.array([50, 0, 7]), 8, 1)
    assert counts.sum(axis=0).tolist() == [50, 0, 7]


def test_mixed_texts(spark):
    rows, docs = corpus(spark)
    plan = mixing.Mix(docs, block_words=16)
    placed = plan.texts()
    assert placed.columns == ["shard", "order", "row"]
    # Every output shard holds the blocks that were drawn for it, source by source.
    blocks = plan.slots().groupBy("shard", "_source").count().collect()
    assert {(r["shard"], r["_source"]): r["count"] for r in blocks} == {
        (shard, plan.keys[k]): int(n) for (shard, k), n in np.ndenumerate(plan.counts) if n}
    drawn = {(r["shard"], r["order"]): r["_source"] for r in plan.slots().collect()}
    assert all(drawn[r["shard"], r["order"]] == ("" if r["row"]["source"] is None else "=" + r["row"]["source"])
               for r in placed.collect())
    mixed = placed.select("row.*")
    assert mixed.columns == docs.columns
    taken = Counter()
    for r in mixed.collect():
        assert r.text in rows[r.doc_id][1] and r.n_chars == len(r.text)
        taken[r.doc_id] += len(WORD.findall(r.text))
    by_source = Counter()
    for i, text, _, source, *_ in rows:
        assert taken[i] <= 2 * len(WORD.findall(text or ""))
        by_source["" if source is None else "=" + source] += taken[i]
    for key, target in zip(plan.keys, plan.targets):
        assert abs(by_source[key] - target) <= 0.02 * target + 32
    assert mixing.Mix(docs.limit(0)).texts().count() == 0


def test_taken_words_equal_the_mixed_texts(spark, scratch):
    rows, docs = corpus(spark)
    docs.write.parquet(f"{scratch}/documents.parquet")
    found = {r.doc_id: r for r in mixing.mixed_documents(spark, scratch).collect()}
    taken = Counter()
    for r in mixing.Mix(spark.read.parquet(f"{scratch}/documents.parquet").select("doc_id", "text", "source")).texts().collect():
        taken[r["row"]["doc_id"]] += len(WORD.findall(r["row"]["text"]))
    sizes, by_source = Counter(), Counter()
    for i, text, _, source, *_ in rows:
        sizes[source] += len(WORD.findall(text or ""))
        by_source[source] += found[i].taken
    assert len(found) == len(rows)
    for i, text, _, source, *_ in rows:
        assert found[i].size == len(WORD.findall(text or "")) and found[i].source_size == sizes[source]
        assert found[i].taken == taken[i] <= 2 * found[i].size
        assert abs(by_source[source] - found[i].target) <= 0.02 * found[i].target + 2 * mixing.BLOCK_WORDS


def test_columns_of_the_caller_pass_every_stage(spark, scratch):
    rows, docs = corpus(spark, 30)
    extra = {name: F.concat(F.lit(name), F.col("doc_id")) for name in
             ("_key", "key", "row", "_doc_id", "_slice", "_extra", "_size", "_source", "order", "first", "same", "_rest")}
    docs = docs.drop("shard").withColumns(extra)
    docs.select("doc_id", F.lit(1).alias("quality")).limit(0).write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, scratch)
        found = docs.select("doc_id", *extra).collect()
        assert found and all(r[c] == f"{c}{r['doc_id']}" for r in found for c in extra), name


def test_pipeline_stages_on_odd_and_empty_tables(spark, scratch):
    rows, docs = corpus(spark, 60)
    docs = docs.unionByName(docs.where("doc_id in (3, 60)")).unionByName(
        docs.where("doc_id = 5").withColumn("doc_id", docs.doc_id.cast("long") * None))
    for name, part in (("some", docs), ("none", docs.limit(0))):
        folder = f"{scratch}/{name}"
        part.write.parquet(f"{folder}/documents.parquet")
        spark.createDataFrame([(i, i % 2) for i in range(0)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
        spark.createDataFrame([(0, rows[0][1])], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
        current = spark.read.parquet(f"{folder}/documents.parquet")
        for k, (_, stage) in enumerate(corpus_pipeline.STAGES):
            stage(spark, current, folder).write.parquet(f"{folder}/{k}")
            after = spark.read.parquet(f"{folder}/{k}")
            assert k == 4 or after.columns == current.columns
            current = after
        assert (current.count() > 0) == (name == "some")


def test_rows_without_an_id_or_with_a_shared_one(spark, scratch):
    # Made-up texts.
    item, other, third = (" ".join(f"{c}{k}" for k in range(30)) for c in "abc")
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(None, f"x {item} y"), (None, other), (4, other), (3, other), (7, third), (7, f"z {item}"), (7, third), (8, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    one = corpus_pipeline.keep_one_of_each_group(spark, docs, scratch).collect()
    assert len(one) == 4 and {(r.doc_id, r.text) for r in one} == {(3, other), (7, third), (7, f"z {item}"), (8, None)}
    clean = corpus_pipeline.drop_benchmark_leaks(spark, docs, scratch).collect()
    assert Counter((r.doc_id, r.text) for r in clean) == Counter(row for row in rows if item not in (row[1] or ""))


def test_near_duplicates_link_across_region_borders(spark):
    # Made-up texts: chains of edits away from one text, so that links cross the regions of pivots.
    rng = random.Random(5)
    texts = [[f"w{i}" for i in range(120)]]
    for _ in range(150):
        words = list(rng.choice(texts))
        for at in rng.sample(range(len(words)), rng.randint(1, 4)):
            words[at] = f"x{rng.randrange(40)}"
        texts.append(words)
    sets = [{tuple(words[i:i + 5]) for i in range(len(words) - 4)} for words in texts]
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts)], "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in jaccard_join.near_duplicates(docs).collect()}
    assert found == dict(enumerate(group)) and 1 < len(set(group)) < len(group)


def test_pairs_do_not_grow_with_the_square_of_a_group_of_edited_copies(spark, monkeypatch):
    # Made-up texts: one text and copies with up to four words changed, most of them too far from each other for a link.
    rng = random.Random(8)
    texts = [[f"w{i}" for i in range(150)] for _ in range(300)]
    for k, words in enumerate(texts):
        for at in rng.sample(range(150), 0 if k == 170 else rng.randint(2, 4)):
            words[at] = f"x{k}y{at}"
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts)], "doc_id long, text string")
    pairs = []
    across = jaccard_join.pairs_across
    monkeypatch.setattr(jaccard_join, "pairs_across", lambda placed: pairs.append(across(placed)) or pairs[0])
    found = jaccard_join.near_duplicates(docs).collect()
    assert {r.component_id for r in found} == {0} and len(found) == len(texts)
    assert pairs[0].count() <= len(texts)


def test_documents_that_share_too_little_do_not_meet(spark):
    # Made-up texts: every two of the first 15 have one line in common, and the last one is a near copy.
    texts = [" ".join(f"l{min(i, k)}x{max(i, k)}w{at}" for k in range(15) if k != i for at in range(20)) for i in range(15)]
    docs = spark.createDataFrame([*enumerate(texts), (99, texts[14] + " more")], "doc_id long, text string")
    met = jaccard_join.meetings(docs).where("shingle is not null")
    assert {r.doc_id for r in met.select("doc_id").distinct().collect()} == {14, 99}
    found = {r.doc_id: r.component_id for r in jaccard_join.near_duplicates(docs).collect()}
    assert found == {**{i: i for i in range(15)}, 99: 14}


def test_slots_of_a_mix_are_not_broadcast(spark):
    # Made-up texts.
    rows = [(i, " ".join(f"w{i}x{k}" for k in range(300)), f"s{i % 3}") for i in range(30)]
    mixed = mixing.Mix(spark.createDataFrame(rows, "doc_id long, text string, source string")).texts()
    assert mixed.collect()
    plan = mixed._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    joins = re.findall(r"(\w+Join)[^\n]*_block#", plan)
    assert joins and set(joins) == {"SortMergeJoin"}
