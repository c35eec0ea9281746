"""Near-duplicate documents and repeated lines against comparisons of all pairs."""

import random
from itertools import combinations

import numpy as np
import pytest

from retailflow.llm import line_dedup, linking, near_dedup

WORDS = [f"{a}{b}{c}" for a in ("ka", "lo", "mi", "tu", "re") for b in ("n", "st", "r", "l") for c in ("a", "os", "im", "ed", "y")]


def invented(seed, words=120):
    draw = random.Random(seed)
    return [draw.choice(WORDS) + str(draw.randrange(50)) for _ in range(words)]


def changed(words, places, mark):
    return [f"{mark}{k}" if k in places else w for k, w in enumerate(words)]


def classes_of_all_pairs(texts):
    runs = {}
    for k, text in texts.items():
        words = (text or "").lower().split()
        runs[k] = {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())
    root = {k: k for k in texts}
    for a, b in combinations(sorted(texts), 2):
        if runs[a] and len(runs[a] & runs[b]) >= 0.8 * len(runs[a] | runs[b]):
            old, new = max(root[a], root[b]), min(root[a], root[b])
            root = {k: new if v == old else v for k, v in root.items()}
    return root


@pytest.fixture(scope="module")
def documents(spark):
    texts = {}
    for seed in range(12):
        base = invented(seed)
        texts[seed * 10] = " ".join(base)
        texts[seed * 10 + 1] = " ".join(changed(base, {20}, "x"))
        texts[seed * 10 + 2] = " ".join(changed(base, {20, 60, 90}, "y"))
        texts[seed * 10 + 3] = " ".join(changed(base, set(range(0, 120, 9)), "z"))
    texts |= {900: None, 901: "", 902: " \n ", 903: "two words", 904: "two words", 905: "word " * 30_000, 906: texts[0]}
    return texts, spark.createDataFrame([(k, v, "left alone") for k, v in texts.items()], "doc_id long, text string, item string")


def test_classes_equal_those_of_all_pairs(documents):
    texts, table = documents
    found = {r.doc_id: r.class_id for r in near_dedup.near_duplicates(table).collect()}
    assert found == classes_of_all_pairs(texts)


def test_one_document_of_each_class_stays(spark, documents):
    texts, table = documents
    odd = spark.createDataFrame([(None, texts[0], "null id"), (903, "two words", "left alone")], table.schema)
    kept = near_dedup.drop_near_duplicates(table.union(odd))
    assert kept.columns == table.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(classes_of_all_pairs(texts).values()))


def test_repeated_passages_hide_no_copies(spark):
    rows = []
    for seed in range(12):
        passage, rest = " ".join(invented(seed, 60)), " ".join(invented(seed + 50, 60))
        rows += [(2 * seed, f"{passage} {rest}"), (2 * seed + 1, f"{passage} " * 1000 + rest)]
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.class_id for r in found.collect()} == {k: k - k % 2 for k in range(24)}


def test_no_documents(documents):
    _, table = documents
    assert near_dedup.near_duplicates(table.limit(0)).count() == 0
    assert near_dedup.drop_near_duplicates(table.limit(0)).count() == 0
    assert line_dedup.drop_repeated_lines(table.limit(0)).count() == 0


def test_the_first_of_similar_lines_stays(spark):
    line = " ".join(invented(1, 40))
    rows = [(2, f"own words here\n{line.upper()}!\n\nend two"), (1, f"{line}\nshort\nshort"), (3, None), (4, ""), (5, f"\n{line}\n"),
            (None, f"{line}\nlast line")]
    table = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'kept' number", "map('a', 1) line")
    found = line_dedup.drop_repeated_lines(table, lost="lost")
    assert found.columns == [*table.columns, "lost"]
    assert {r.doc_id: (r.text, r.lost) for r in found.collect()} == {
        1: (f"{line}\nshort", 1), 2: ("own words here\n\nend two", 1), 3: (None, 0), 4: ("", 0), 5: ("\n", 1), None: ("last line", 1)}
    assert {r.doc_id for r in line_dedup.drop_repeated_lines(table, keep_emptied=False).collect()} == {1, 2, 3, 4, None}


def plain_distance(a, b):
    if not a or not b:
        return len(a) + len(b)
    return min(plain_distance(a[1:], b) + 1, plain_distance(a, b[1:]) + 1, plain_distance(a[1:], b[1:]) + (a[0] != b[0]))


def test_edit_distance():
    draw = random.Random(5)
    for _ in range(300):
        a, b = ([draw.choice("abc") for _ in range(draw.randrange(6))] for _ in range(2))
        assert line_dedup.edit_distance(a, b) == plain_distance(a, b)


def test_majority_of_bits():
    draw = np.random.default_rng(2)
    sizes, values = [1, 9, 300, 2, 1000], draw.integers(0, 2**32, 40, np.uint32)
    hashes, weight = draw.choice(values, sum(sizes)), draw.integers(1, 28, sum(sizes)).astype(np.uint64)
    first = np.r_[0, np.cumsum(sizes)]
    found = np.unpackbits(line_dedup.majority(hashes, first[:-1], weight, 27), axis=1)
    for row, a, b in zip(found, first, first[1:]):
        votes = sum(int(w) * np.unpackbits(h.reshape(1).view(np.uint8)).astype(int) for h, w in zip(hashes[a:b], weight[a:b]))
        assert (row == (2 * votes > int(weight[a:b].sum()))).all()


def test_lines_left_equal_those_of_all_pairs(spark):
    draw, lines = random.Random(8), []
    for seed in range(40):
        line = invented(seed, draw.choice([5, 8, 25, 60]))
        for edits in (0, 1, 2, 5, 9):
            near = list(line)
            for _ in range(edits):
                at = draw.randrange(len(near) + 1)
                near[at:at + draw.randrange(2)] = draw.choice([[], [draw.choice(WORDS)]])
            lines.append(" ".join(near) or "none")
    root = list(range(len(lines)))
    for i, j in combinations(range(len(lines)), 2):
        a, b = lines[i].split(), lines[j].split()
        long = min(len(a), len(b)) >= line_dedup.LEAST_WORDS
        if a == b or long and line_dedup.edit_distance(a, b) <= 0.15 * max(len(a), len(b)) + 1e-9:
            old, new = max(root[i], root[j]), min(root[i], root[j])
            root = [new if x == old else x for x in root]
    table = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    found = line_dedup.drop_repeated_lines(table, lost="lost").filter("lost = 0").collect()
    assert {r.doc_id for r in found} == set(root)


def test_lines_at_the_limit_of_similarity_are_found(spark):
    draw, lines = random.Random(3), []
    for seed in range(400):
        line = invented(seed, draw.choice([7, 14, 20, 40]))
        places = draw.sample(range(len(line)), int(0.15 * len(line)))
        lines += [" ".join(line), " ".join(changed(line, places, f"v{seed}x"))]
    table = spark.createDataFrame([(k, line) for k, line in enumerate(lines)], "doc_id long, text string")
    found = {r.doc_id: r.lost for r in line_dedup.drop_repeated_lines(table, lost="lost").collect()}
    assert not any(found[k] for k in range(0, 800, 2))
    assert sum(found[k] for k in range(1, 800, 2)) >= 0.97 * 400


def test_all_items_of_a_bucket_meet(spark, monkeypatch):
    far = [0, 0x0F0F, 0xF0F0 << 16, 1]
    rows = [(k, x.to_bytes(8, "little")) for k, x in enumerate(far)]
    sketches = spark.createDataFrame(rows, "item long, sketch binary")
    for size in (2000, 1):
        monkeypatch.setattr(linking, "CHUNK_SKETCHES", size)
        found = linking.candidate_clusters(sketches.selectExpr("7L bucket", "item"), sketches, 3)
        assert {(r["item"], r["group"]) for r in found.collect()} == {(0, 0), (3, 0)}


def test_chained_clusters_are_compared_in_parts(spark, monkeypatch):
    """A chain of near sketches is one cluster, but its items only meet in the buckets that they share."""
    monkeypatch.setattr(linking, "CHUNK_ROWS", 4)
    size = 200
    sketches = spark.createDataFrame([(k, (2 ** (k % 60) - 1).to_bytes(8, "little")) for k in range(size)], "item long, sketch binary")
    buckets = spark.createDataFrame([(b, k) for k in range(size) for b in (k, k + 1)], "bucket long, item long")
    found = linking.candidate_clusters(buckets, sketches, 64).collect()
    assert len({r["group"] for r in found}) == 1
    assert len(found) <= 2 * size
    parts = {}
    for r in found:
        parts.setdefault(r["part"], set()).add(r["item"])
    assert all(any({k, k + 1} <= items for items in parts.values()) for k in range(size - 1))


def test_word_counts_keep_unlike_texts_apart(spark):
    """Texts with equal sketches are linked only if their word counts allow them to be similar."""
    texts = [text for k in range(16) for text in ([k] * 40, [k] * 20, [k] * 34 + [k + 1] * 6)]
    counts = linking.counted_words(np.array(sum(texts, []), np.uint64), np.cumsum([0, *map(len, texts)]))
    table = spark.createDataFrame([(k, bytes(8), row.tobytes()) for k, row in enumerate(counts)], "item long, sketch binary, counts binary")
    found = linking.candidate_clusters(table.selectExpr("7L bucket", "item"), table, 3, 0.15).collect()
    assert {(r["item"], r["group"]) for r in found} == {(k + other, k) for k in range(0, 48, 3) for other in (0, 2)}


def test_word_counts_never_rule_out_too_much():
    """The least number of edits by word counts is at most the edit distance, also for words found over 255 times."""
    draw = random.Random(8)
    texts = [[draw.choice("abcdefgh") for _ in range(draw.randrange(1, 30))] for _ in range(80)] + [["a"] * 600, ["a"] * 590 + ["b"] * 9]
    hashes = np.array([ord(word) for text in texts for word in text], np.uint64)
    bins = linking.counted_words(hashes, np.cumsum([0, *map(len, texts)]))[:, 8:]
    for i in range(len(texts)):
        least = linking.least_edits(np.repeat(bins[i:i + 1], len(bins), axis=0), bins)
        assert all(least[j] <= line_dedup.edit_distance(texts[i], texts[j]) for j in range(len(texts)))
