"""Repeated passages against a plain search on small made-up texts."""

import collections
import random

from pyspark.sql import functions as F

from fleetlens.llm import line_dedup


def plain(rows):
    """Lines that stay, for lines of one word each: the dealt windows, compared one by one."""
    lines = {i: text.split("\n") for i, text in rows}
    full = {i: [k for k, line in enumerate(found) if line.strip()] for i, found in lines.items()}
    seen = collections.defaultdict(list)
    for i in sorted(lines):
        for k in range(len(full[i]) - 2):
            seen[tuple(lines[i][p].strip() for p in full[i][k : k + 3])].append((i, k))
    gone = collections.defaultdict(set)
    for places in seen.values():
        (first, start), *later = places
        for i, k in later:
            gone[i] |= {full[i][p] for p in range(k, k + 3) if i != first or p >= start + 3}
    return {i: "\n".join(line for p, line in enumerate(found) if p not in gone[i]) for i, found in lines.items()}


def clean(spark, rows):
    return {r.row.doc_id: r.clean for r in line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}


def test_equals_comparing_all_windows(spark):
    rng = random.Random(4)
    rows = [(i, "\n".join(rng.choice(["a", "b", "c", "é", " d ", "", "日本"]) for _ in range(rng.randint(0, 25)))) for i in range(60)]
    assert clean(spark, rows) == plain(rows)


def test_a_repeat_does_not_take_from_its_first_occurrence(spark):
    assert clean(spark, [(1, "\n".join(["- item"] * 6))]) == {1: "\n".join(["- item"] * 3)}


def test_long_passages_are_found_wherever_they_stand(spark):
    rng = random.Random(8)

    def words(n):
        return [f"w{rng.randrange(10**9)}" for _ in range(n)]

    rows, passages = [], []
    for i in range(0, 300, 2):
        passage = words(rng.randint(51, 90))
        passages.append(set(passage))
        for j in (i, i + 1):
            rows.append((j, " ".join(words(rng.randint(0, 40)) + passage + words(rng.randint(0, 40)))))
    left = clean(spark, rows)
    for i, passage in enumerate(passages):
        assert left[2 * i] == rows[2 * i][1]
        own = [w for w in rows[2 * i + 1][1].split() if w not in passage]
        stays = left[2 * i + 1].split()
        assert [w for w in stays if w not in passage] == own
        assert len(stays) - len(own) <= 30


def test_odd_rows(spark):
    rows = [(1, None), (None, "x y\nz\nz"), (3, ""), (3, ""), (4, " \r\n\t"), (5, "same " * 40000), (6, "same " * 40000)]
    left = clean(spark, rows)
    assert left[3] == "" and left[None] == "x y\nz\nz" and left[4] == " \r\n\t"
    assert len(left[6].split()) < len(left[5].split()) <= 32
    assert clean(spark, rows[:0]) == {}


def test_the_filter_stays_selective_with_many_repeats(spark):
    repeated = spark.range(30_000_000).select(F.xxhash64("id").alias("hash"))
    others = spark.range(-1000, 0).select("id", F.col("id").alias("row_key"), F.array(F.xxhash64("id")).alias("hashes"))
    others = others.withColumns({"starts": F.array(F.lit(0)), "ends": F.array(F.lit(3))})
    assert line_dedup._likely(others, repeated).count() < 200


def test_a_common_window_is_spread_over_documents(spark):
    found = spark.range(0, 2000, 1, 2).select("id", F.xxhash64("id").alias("row_key"), F.array(F.lit(5).cast("long")).alias("hashes"))
    found = found.withColumns({"starts": F.array(F.lit(0)), "ends": F.array(F.lit(3))})
    likely = line_dedup._likely(found, spark.createDataFrame([(5,)], "hash long"))
    assert likely.count() == 2000
    assert likely.groupBy("hash").count().agg(F.max("count")).first()[0] == 2
