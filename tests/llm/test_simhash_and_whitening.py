"""SimHash components against comparisons of all pairs, and whitened embeddings against plain linear algebra."""

import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from retailflow.llm import linking, simhash_dedup, whitening


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda x: x[0].lower(), text or ""))
    runs = [" ".join(words[k:k + 4]) for k in range(len(words) - 3)] or ([" ".join(words)] if words else [])
    hashes = [xxh64_intdigest(x.encode(), 42) for x in runs]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def groups_of_all_pairs(prints, radius):
    group = {k: k for k in prints}
    for a in prints:
        for b in prints:
            if (prints[a] ^ prints[b]).bit_count() <= radius and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if v == old else v for k, v in group.items()}
    return group


@pytest.mark.parametrize("radius", [1, 2, 4])
def test_every_few_bits_are_ignored_by_some_mask(radius):
    draw, masks = random.Random(radius), simhash_dedup.covering_masks(radius)
    for _ in range(3000):
        changed = sum(1 << k for k in draw.sample(range(64), radius))
        assert any(mask & changed == 0 for mask in masks)


def test_components_equal_those_of_all_pairs(spark, monkeypatch):
    draw = random.Random(4)
    texts = {}
    for group in range(12):
        words = [f"w{draw.randrange(500)}" for _ in range([5, 60, 3000][group % 3])]
        for copy in range(8):
            texts[10 * group + copy] = " ".join(words)
            words[draw.randrange(len(words))] = f"new{group}x{copy}"
    texts |= {900: None, 901: " \n\t", 902: "", 903: "Two WORDS", 904: "two words É", 905: "same " * 5000, 906: "two\x0bwords", 907: texts[0]}
    prints = {k: plain_fingerprint(v) for k, v in texts.items()}
    table = spark.createDataFrame([(k, v, "left alone") for k, v in texts.items()], "doc_id long, text string, print string")
    monkeypatch.setattr(simhash_dedup, "PIECE_WORDS", 7)
    found = simhash_dedup.simhash_components(table).collect()
    assert {r.doc_id: r.fingerprint for r in found} == {k: f"{v:016x}" for k, v in prints.items()}
    assert {r.doc_id: r.component_id for r in found} == groups_of_all_pairs(prints, 4)
    assert len(set(groups_of_all_pairs(prints, 4).values())) < len(texts) - 15
    assert simhash_dedup.simhash_components(table.limit(0)).count() == 0


@pytest.mark.parametrize("chunk", [3, 50_000])
def test_large_buckets_lose_no_links(spark, chunk):
    draw = random.Random(9)
    prints = {0}
    for _ in range(250):
        prints.add(draw.choice(sorted(prints)) ^ sum(1 << k for k in draw.sample(range(63), draw.choice([3, 4, 7]))))
    links = simhash_dedup.near_links(spark.createDataFrame([(x,) for x in prints], "print long"), 4, chunk)
    expected = groups_of_all_pairs({x: x for x in prints}, 4)
    found = {}
    for row in linking.components(links).collect():
        found.setdefault(row["group"], set()).add(row["item"])
    groups = {}
    for item, group in expected.items():
        groups.setdefault(group, set()).add(item)
    assert sorted(map(sorted, found.values())) == sorted(sorted(x) for x in groups.values() if len(x) > 1)


def test_long_chains_and_stars_are_one_group(spark, monkeypatch):
    monkeypatch.setattr(linking, "LINKS_PER_TASK", 100)
    links = [(k, k + 1) for k in range(3000)] + [(5000, k) for k in range(5001, 6000)] + [(9000, 9000)]
    table = spark.createDataFrame(links, "a long, b long").repartition(40)
    found = {}
    for row in linking.components(table).collect():
        found.setdefault(row["group"], []).append(row["item"])
    assert sorted(map(sorted, found.values())) == [list(range(3001)), list(range(5000, 6000))]


def plain_whitening(vectors):
    x = np.floor(np.array(vectors, float) * 256)
    fit = np.unique(x, axis=0)
    centre = fit.mean(axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    return (x - centre) @ axes[:, ::-1] / np.sqrt(np.maximum(values[::-1], 1e-9)), values[::-1] / values.sum(), fit


def test_whitening_equals_plain_linear_algebra(spark):
    draw = np.random.default_rng(2)
    vectors = (draw.normal(size=(300, 7)) @ draw.normal(size=(7, 7)) / 4).tolist()
    vectors += [vectors[0]] * 200
    odd = [None, [], [1.0, None, *[0.0] * 5], [float("nan")] * 7, [float("inf")] * 7, [1.0, 2.0]]
    table = spark.createDataFrame([(k, v, "left alone") for k, v in enumerate(vectors + odd)], "vec_id long, embedding array<double>, vector string")
    scores, shares, fit = plain_whitening(vectors)
    found = whitening.whitening_report(table).collect()
    assert {(r.vec_id, r.component) for r in found} == {(k, c) for k in range(500) for c in range(1, 5)}
    ours = np.zeros((500, 4))
    for r in found:
        ours[r.vec_id, r.component - 1] = r.whitened
        assert r.explained == pytest.approx(shares[r.component - 1], rel=1e-9)
        assert r.n == len(fit) and r.identity_error < 1e-9
        apart = [r.n * int(a) - int(b) for a, b in zip(np.floor(np.array(vectors[r.vec_id]) * 256), fit.sum(axis=0))]
        assert r.deviation == sum(a * a for a in apart)
    ours *= np.sign((ours * scores[:, :4]).sum(axis=0))
    assert np.allclose(ours, scores[:, :4], atol=1e-9)


def test_whitening_of_few_directions(spark):
    line = [(k, [float(k), 2.0 * k, 5.0]) for k in range(5)]
    table = spark.createDataFrame(line, "vec_id long, embedding array<float>")
    assert {r.component for r in whitening.whitening_report(table).collect()} == {1}
    assert whitening.whitening_report(table.filter("vec_id = 1")).count() == 0
    assert whitening.whitening_report(table.limit(0)).count() == 0


def test_factor_and_rotations():
    draw = np.random.default_rng(1)
    for size, rank in ((1, 1), (5, 5), (12, 4), (33, 33)):
        half = draw.normal(size=(size, rank)) * np.logspace(0, -3, rank)
        matrix = half @ half.T
        factor = whitening.pivoted_factor(matrix)
        assert factor.shape == (size, rank) and np.allclose(factor @ factor.T, matrix)
        columns = whitening.orthogonal_columns(factor)
        assert np.allclose((columns ** 2).sum(axis=0), np.linalg.eigvalsh(matrix)[::-1][:rank], rtol=1e-6, atol=0)
        assert np.allclose(columns @ columns.T, matrix)
