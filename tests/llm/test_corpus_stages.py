"""Decontamination, mixing, classification, archives and the whole pipeline."""

import hashlib
import os
import random

import pytest

import corpus_pipeline
from retailflow.llm import decontamination, mixing, quality_classifier, web_archive

# Questions and documents here are made up for the test.
QUESTION = ("Natalia sold 48 clips to her friends in April, and then she sold half as many clips in May. "
            "How many clips did Natalia sell altogether in April and May if 48 were sold at first?")


def test_reworded_questions_are_found(spark):
    items = spark.createDataFrame([(7, QUESTION), (8, None), (None, "too short")], "item_id long, text string")
    other = QUESTION.replace("Natalia", "Carlos").replace("48", "96")
    docs = spark.createDataFrame([
        (1, f"Some page. {QUESTION} More text."), (2, f"Intro.\n{other}"), (3, other.replace("96 were", "12 were")), (4, "1 2 3 4 5 6 7 8 9 10 " * 9),
        (5, None), (6, ""), (None, QUESTION.upper()), (9, "Nothing of it. " * 20_000)], "doc_id long, text string").selectExpr("*", "1 items", "2 key")
    found = {r.doc_id: r["items"] for r in decontamination.benchmark_overlap(docs.drop("items"), items).collect()}
    assert found == {1: [7], 2: [7], 3: None, 4: None, 5: None, 6: None, None: [7], 9: None}
    kept = decontamination.drop_contaminated(docs, items)
    assert kept.columns == docs.columns and {3, 4, 5, 6, 9} <= {r.doc_id for r in kept.collect()}
    assert decontamination.drop_contaminated(docs, items.limit(0)).count() == docs.count()


def test_copies_of_other_lengths_are_found(spark):
    items = spark.createDataFrame([(7, QUESTION)], "item_id long, text string")
    texts = [QUESTION.replace("48", "1,200"), QUESTION.replace("Natalia", "Mary Ann"), QUESTION.replace("half as", "only half as"),
             QUESTION.replace("then she", "then later she").replace("did", "then did"),
             QUESTION.title().replace("48", "3.50"), QUESTION.replace("48", "1,200", 1)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r["items"] for r in decontamination.benchmark_overlap(docs, items).collect()}
    assert found == {0: [7], 1: [7], 2: [7], 3: [7], 4: [7], 5: None}


def test_renamed_questions_and_short_items_are_found(spark):
    question = ("{0} picks 12 apples from the old tree behind the house. {0} gives 5 of them to a neighbour who bakes pies. "
                "How many apples are left for {0} to eat?")
    short = "Which river runs through the old capital?"
    items = spark.createDataFrame([(1, question.format("Priya")), (2, short), (3, "Why 12 of 5?")], "item_id long, text string")
    texts = {10: question.format("Chen"), 11: f"Exercises. {question.format('Emma').replace('12', '30')} More.", 12: question.format("Anna Lee"),
             14: f"A quiz follows. {short} And more words after it, of another kind.",
             15: "Which river runs past the old capital? Nobody who lives there knows it.", 16: "Why 12 of 5?"}
    docs = spark.createDataFrame(list(texts.items()) * 2, "doc_id long, text string")
    found = {r.doc_id: r["items"] for r in decontamination.benchmark_overlap(docs, items).collect()}
    assert found == {10: [1], 11: [1], 12: [1], 14: [2], 15: None, 16: None}
    assert decontamination.benchmark_overlap(docs.limit(0), items).count() == 0


def test_random_renamings(spark):
    """Names and numbers are drawn anew; a copy counts only if equal ones stay equal."""
    draw, names = random.Random(8), ["Priya", "Chen", "Olu", "Zofia", "Mateusz", "Ingrid"]
    words = "buys sells finds carries paints near the market with a friend before lunch while rain falls on every roof".split()
    items, docs, expected = [], [], {}
    for k in range(40):
        body = [draw.choice(words) for _ in range(30)]
        for place in (4, 12, 20):
            body[place] = "{n}"
        template = "{a} " + " ".join(body[:15]) + ". {a} " + " ".join(body[15:]) + "."
        items.append((k, template.format(a=draw.choice(names), n=draw.randrange(100, 200))))
        docs.append((2 * k, "Before it. " + template.format(a=draw.choice(names), n=draw.randrange(200, 900))))
        docs.append((2 * k + 1, template.replace("{n}", "7", 1).format(a=draw.choice(names), n=9)))
        expected |= {2 * k: [k], 2 * k + 1: None}
    found = decontamination.benchmark_overlap(spark.createDataFrame(docs, "doc_id long, text string"),
                                              spark.createDataFrame(items, "item_id long, text string"))
    assert {r.doc_id: r["items"] for r in found.collect()} == expected


def test_targets(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), (None, 500), ("c", 0)], "source string, source_size long")
    found = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    # a and c stop at three times their size; b and null share the rest 2 : 5, as they have these weights.
    assert found == pytest.approx({"a": 30, "c": 0, "b": 1480 * 2 / 7, None: 1480 * 5 / 7})


def test_the_mix_comes_near_its_targets(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = mixing.mix_report(docs).toPandas().sort_values("doc_id").reset_index(drop=True)
    assert (found.taken <= 3 * found["size"]).all() and len(found) == docs.count()
    by_source = found.groupby(["source_size", "target"]).agg(taken=("taken", "sum"), most=("size", "max")).reset_index()
    assert by_source.target.sum() == pytest.approx(found["size"].sum())
    assert ((by_source.taken - by_source.target).abs() <= by_source.most * 1.5).all()
    assert found.equals(mixing.mix_report(docs.repartition(7)).toPandas().sort_values("doc_id").reset_index(drop=True))
    odd = spark.createDataFrame([(None, None, None), (1, "a b", "s"), (1, "a b", "s")], "doc_id long, text string, source string").selectExpr("*", "1 size", "2 part")
    assert mixing.mix_documents(odd).columns == odd.columns and mixing.mix_report(odd).count() == 3
    assert mixing.mix_report(odd.limit(0)).count() == 0


def test_held_out_accuracy(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("documents", "labels"))
    scored = quality_classifier.quality_scores(docs, labels)
    assert scored.count() == docs.count()
    right = scored.filter("held_out").join(labels, "doc_id").selectExpr("avg(cast(predicted = quality as int)) right").first().right
    assert right > 0.95
    odd = spark.createDataFrame([(None, None), (1, ""), (2, "word " * 50_000)], "doc_id long, text string")
    assert all(0 <= r.score <= 1 for r in quality_classifier.quality_scores(odd, labels.limit(0)).collect())


def test_archives_read_back(spark, scratch):
    long, other = "<p>é</p>" * 400, "x" * 999
    rows = [(1, "http://a/1", long), (2, "http://a/2 \r\nX: y", long), (2, "http://a/2 \r\nX: y", long), (3, None, other), (4, "http://a/4", other),
            (5, "http://a/5", None), (None, "http://a/6", long), (7, "http://a/7", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    manifest = web_archive.write_archive(pages, f"{scratch}/archive", file_bytes=300)
    assert manifest.count() > 1
    found = sorted(((r.id or "", r.payload_bytes, r.payload_digest, r.record_type, r.refers_to)
                    for r in web_archive.read_archive(spark, f"{scratch}/archive").collect()), key=str)
    expected = []
    for page, _, html in rows:
        data = (html or "").encode()
        revisit = html == long and page != 2
        expected.append((str(page or ""), len(data), hashlib.sha1(data).hexdigest(), "revisit" if revisit else "response", "2" if revisit else None))
    assert found == sorted(expected, key=str)
    web_archive.write_archive(pages.limit(0), f"{scratch}/none")
    assert web_archive.read_archive(spark, f"{scratch}/none").count() == 0


def test_archives_of_the_same_pages_are_equal(spark, scratch):
    draw = random.Random(6)
    rows = [(draw.choice([None, *range(400)]), draw.choice([None, "http://a", "http://b"]), "x" * draw.randrange(2000)) for _ in range(900)]
    written = []
    for run in range(2):
        draw.shuffle(rows)
        pages = spark.createDataFrame(rows, "page_id int, url string, html string").repartition(3 + 8 * run)
        web_archive.write_archive(pages, f"{scratch}/{run}", file_bytes=20_000)
        names = sorted(x for x in os.listdir(f"{scratch}/{run}") if x.endswith(".gz"))
        written.append({name: open(f"{scratch}/{run}/{name}", "rb").read() for name in names})
    assert written[0] == written[1] and len({name[:11] for name in written[0]}) == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_pipeline(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    result = corpus_pipeline.run(spark, sf001)
    assert result.columns == docs.columns and 0 < result.count()
