"""The toxicity score on held-out documents of the given tables and on odd ones."""

from __future__ import annotations

import math
import os
import random
import zlib

import pyarrow as pa
from pyspark.sql import functions as F

from tripyard.llm import queries, toxicity
from tripyard.llm.words import text_bytes


def test_ranks_held_out_documents(spark):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = queries.table(spark, source, "labels")
    rows = queries.toxicity_scores(spark, source).filter("held_out").join(labels, "doc_id").filter("toxic IN (0, 1)").collect()
    toxic, clean = ([r.score for r in rows if r.toxic == k] for k in (1, 0))
    wins = sum((a > b) + (a == b) / 2 for a in toxic for b in clean)
    assert wins / len(toxic) / len(clean) > 0.94
    assert sum(r.predicted == r.toxic for r in rows) / len(rows) > 0.95


def test_held_out_documents_teach_nothing(spark, documents):
    # made-up words stand in for insults
    rows = [(k, "plain words here and " + ("zorg blat" if k % 3 == 0 else "kind quiet") * 1) for k in range(400)]
    docs = documents(rows)
    labels = spark.createDataFrame([(k, int(k % 3 == 0)) for k in range(400)], "doc_id bigint, toxic int")
    flipped = labels.withColumn("toxic", F.when(toxicity.fold(F.col("doc_id")) == 0, 1 - F.col("toxic")).otherwise(F.col("toxic")))
    first, second = toxicity.train(docs, labels), toxicity.train(docs, flipped)
    assert all((a == b) if isinstance(a, float) else (a == b).all() for a, b in zip(first, second))
    odd = documents([(1, None), (1, ""), (None, "zorg blat"), (2, "zorg " * 50_000), (3, "unseen")]).withColumn("score", F.lit("own"))
    assert [0 <= r.score <= 1 for r in toxicity.score(odd, first, odd.columns).collect()] == [True] * 5
    kept = toxicity.drop_toxic(docs, labels)
    assert kept.columns == docs.columns and kept.filter("doc_id % 3 = 0").count() == 0 and kept.count() == 266


def test_missing_classes_and_empty_tables(spark, documents):
    docs = documents([(k, "a b") for k in range(20)])
    labels = spark.createDataFrame([(k, 0) for k in range(20)], "doc_id bigint, toxic int")
    assert toxicity.drop_toxic(docs, labels).count() == 20
    assert toxicity.drop_toxic(docs, labels.withColumn("toxic", F.lit(None).cast("int"))).count() == 20
    assert toxicity.drop_toxic(docs.limit(0), labels.limit(0)).count() == 0


def _direct_ratios(rows, discount):
    """Log-likelihood ratio of every word, from plain dictionaries."""
    counts, stems, after = {}, {}, {}
    totals = [0, 0]
    for text, toxic in rows:
        before = None
        for word in text.split():
            counts.setdefault(word, [0, 0])[toxic] += 1
            stems.setdefault(word[:5], [0, 0])[toxic] += 1
            totals[toxic] += 1
            after.setdefault(word, set()).add(before)
            before = word
    stands = {s: sum(len(a) for w, a in after.items() if w[:5] == s) for s in stems}

    def chance(word, k):
        keep = lambda table: {x: max(n[k] - discount, 0) / totals[k] for x, n in table.items()}
        own, of_stem = keep(counts), keep(stems)
        stem = of_stem[word[:5]] + (1 - sum(of_stem.values())) * stands[word[:5]] / sum(stands.values())
        return own[word] + (1 - sum(own.values())) * stem * len(after[word]) / stands[word[:5]]

    return {w: math.log(chance(w, 1) / chance(w, 0)) for w in counts}


def test_ratios_equal_direct_ones(spark, documents):
    rng = random.Random(5)
    # made-up words; some share their first five letters
    names = ["zorgblatter", "zorgblume", "zorgb", "plain", "plainly", "kind", "quiet", "over"]
    texts = [(" ".join(rng.choices(names, [3 + 4 * (k % 2), 3, 1, 2, 2 + k % 2, 4, 4, 1], k=12)), k % 2) for k in range(300)]
    docs = documents([(k, text) for k, (text, _) in enumerate(texts)])
    labels = spark.createDataFrame([(k, toxic) for k, (_, toxic) in enumerate(texts)], "doc_id bigint, toxic int")
    model = toxicity.train(docs, labels)
    taught = [t for k, t in enumerate(texts) if zlib.crc32(str(k).encode()) % 5 > 1]
    data, offsets = text_bytes(pa.array(names))
    prints, _, _ = toxicity.expressions(data, offsets)
    got = dict(zip(model.prints.tolist(), model.ratios.tolist()))
    direct = [_direct_ratios(taught, d) for d in toxicity.DISCOUNTS]
    assert any(all(math.isclose(got[p], want[w], rel_tol=1e-6, abs_tol=1e-9) for w, p in zip(names, prints.tolist())) for want in direct)


def test_whole_words_count_in_every_script(spark, documents):
    # made-up insults: only the end of a long word, a part between marks, or characters within an unspaced text give them away
    toxic = ["a communicatorzorg here", "well “you-blat”, then", "今日は悪口馬鹿です"]
    clean = ["a communicatorkind here", "well “you-dear”, then", "今日は天気良好です"]
    rows = [(k, (toxic if k % 2 else clean)[k // 2 % 3]) for k in range(900)]
    labels = spark.createDataFrame([(k, k % 2) for k in range(900)] + [(1, 0), (1, 1)], "doc_id bigint, toxic int")
    docs = documents(rows)
    model = toxicity.train(docs, labels)
    got = {r.row.text: r.score for r in toxicity.score(docs, model, ["text"]).collect()}
    assert min(got[t] for t in toxic) > 0.5 > max(got[t] for t in clean)
