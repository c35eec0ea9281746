"""Each stage of the corpus pipeline removes what it is for and leaves clean documents alone.

All documents are made up: clean ones from a list of words, and planted ones of each kind.
"""

import random

import pytest

import corpus_pipeline
from retailflow.llm.storage import stored

SYLLABLES = ["ka", "lo", "mi", "tu", "re", "san", "vel", "dor", "pim", "ost"]
QUESTION = ("Priya picks 12 apples from the old tree behind the house. Priya gives 5 of them to a neighbour who bakes pies. "
            "How many apples are left for Priya to eat?")
NOTICE = "This line about cookies and terms of service stands at the foot of every page of the site."


def sentence(draw, words=12):
    return " ".join("".join(draw.choices(SYLLABLES, k=draw.choice([1, 2, 3]))) for _ in range(words)).capitalize() + "."


def clean(draw):
    return "\n".join(" ".join(sentence(draw) for _ in range(3)) for _ in range(4))


def junk(draw):
    return " ".join("".join(draw.choices("#$%&*|<>0123456789xq", k=draw.randrange(3, 20))) for _ in range(60))


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    draw = random.Random(11)
    texts, kinds = {}, {}
    for k in range(240):
        texts[k], kinds[k] = clean(draw), "clean"
    for k in range(300, 420):
        texts[k], kinds[k] = junk(draw), "junk"
    for k in range(500, 520):
        copy = texts[k - 500].split(" ")
        copy[20] = "changed"
        texts[k], kinds[k] = " ".join(copy).replace("\n", " "), "copy"
    for k in range(600, 620):
        texts[k], kinds[k] = f"{clean(draw)}\n{NOTICE}", "notice"
    for k in range(700, 720):
        texts[k], kinds[k] = f"{clean(draw)} {QUESTION.replace('Priya', 'Chen').replace('12', str(k))}", "question"
    texts[800], kinds[800] = texts[0], "copy"
    folder = str(tmp_path_factory.mktemp("planted"))
    rows = [(k, text, "en", f"s{k % 3}", len(text), "left alone") for k, text in texts.items()]
    columns = "doc_id long, text string, lang string, source string, n_chars long, item string"
    spark.createDataFrame(rows, columns).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(k, int(kinds[k] != "junk"), 0) for k in texts], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, texts, kinds


def test_each_stage_removes_its_kind(spark, planted):
    folder, texts, kinds = planted
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, left = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, folder), "planted")
        left[name] = {r.doc_id: r.text for r in docs.collect()}
        assert docs.columns == columns

    def of(name, kind):
        return {k for k in left[name] if kinds[k] == kind}

    every = {kind: {k for k in kinds if kinds[k] == kind} for kind in set(kinds.values())}
    assert len(of("quality classifier", "junk")) <= 2
    assert all(len(of("quality classifier", kind)) >= 0.97 * len(every[kind]) for kind in every if kind != "junk")
    lines = left["line dedup"]
    assert sum(NOTICE in text for text in lines.values()) == 1
    assert all(lines[k] == texts[k] for k in of("line dedup", "clean"))
    assert not of("near-duplicate removal", "copy") & {k for k in every["copy"] if k - 500 in of("line dedup", "clean")}
    assert len(of("near-duplicate removal", "clean")) == len(of("line dedup", "clean"))
    assert not of("decontamination", "question")
    assert of("decontamination", "clean") == of("near-duplicate removal", "clean")
    assert set(left["source mix"]) <= set(left["decontamination"])


def test_odd_tables(spark, planted, tmp_path):
    folder, texts, _ = planted
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    odd = spark.createDataFrame([(None, None, None, None, None, None), (900, None, "en", "s1", 0, ""), (901, "", None, "s1", 0, None),
                                 (1, texts[1], "en", "s1", len(texts[1]), "left alone")], docs.schema)
    for rows in (odd.union(odd), odd.limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            rows = stored(stage(spark, rows, folder), "odd")
            assert rows.columns == docs.columns
            assert rows.count() <= 8
