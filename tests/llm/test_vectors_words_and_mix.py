"""Exact clustering, spelling variants and the weighted mix against plain versions, on small made-up tables with odd rows."""

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from payrisk.llm import centroids, curriculum, spelling


def plain_kmeans(ids, x, clusters, rounds):
    first = sorted(range(len(x)), key=lambda i: hashlib.sha256(f"2:{ids[i]}".encode()).hexdigest())[:clusters]
    centres = x[first]
    for left in range(rounds, -1, -1):
        squares = ((x[:, None] - centres[None])**2).sum(2)
        nearest = squares.argmin(1)
        if left:
            centres = np.array([x[nearest == j].sum(0) // (nearest == j).sum() if (nearest == j).any() else c
                                for j, c in enumerate(centres)])
    return nearest, squares.min(1), centres


def test_clusters_equal_plain_kmeans(spark):
    draw = np.random.default_rng(5)
    x = np.concatenate([draw.normal(c, 0.05, (60, 4)) for c in draw.normal(0, 0.5, (6, 4))] + [np.full((90, 4), 0.25)])
    rows = [(i, v.tolist(), "a", 0) for i, v in enumerate(x)]
    odd = [(900, None, "null", 0), (901, [1.0], "short", 0), (902, [1.0, None, 1.0, 1.0], "hole", 0), (903, [float("nan")] * 4, "nan", 0),
           (904, [float("inf")] * 4, "inf", 0), (905, [1e30] * 4, "huge", 0)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, bound string, cluster int").repartition(4)
    got = {r["vec_id"]: r for r in centroids.cluster_vectors(vectors, clusters=7, rounds=5, dimensions=4).collect()}
    nearest, squares, centres = plain_kmeans(range(len(x)), np.floor(256 * x).astype(int), 7, 5)
    assert len(got) == len(x) and [got[i]["cluster"] for i in range(len(x))] == nearest.tolist()
    assert [got[i]["distance"] for i in range(len(x))] == squares.tolist()
    assert {r["inertia"] for r in got.values()} == {squares.sum()}
    assert all(r["cluster_inertia"] == squares[nearest == r["cluster"]].sum() for r in got.values())
    assert got[0]["centroid_sha256"] == hashlib.sha256(",".join(map(str, centres[nearest[0]])).encode()).hexdigest()
    assert not all(r["scanned"] for r in got.values())


def test_few_or_no_vectors_make_few_or_no_clusters(spark):
    one = spark.createDataFrame([(3, [0.5, 0.5]), (3, [0.5, 0.5]), (None, [0.1, 0.1])], "vec_id long, embedding array<float>")
    got = centroids.cluster_vectors(one, clusters=2, dimensions=2).collect()
    assert sorted(r["distance"] for r in got) == [0, 0, 0] and {r["cluster"] for r in got} == {0, 1}
    assert centroids.cluster_vectors(one.where("false")).collect() == []


def test_bound_losses_hold_for_every_point_of_a_sphere():
    draw = np.random.default_rng(2)
    old = draw.normal(0, 30, (6, 5))
    new, radius = old + draw.normal(0, 3, old.shape), draw.uniform(1, 40, 6)
    losses = centroids.bound_losses(old, new, radius)
    for i in range(6):
        points = draw.normal(0, 1, (4000, 5))
        points = old[i] + radius[i] * points / np.linalg.norm(points, axis=1, keepdims=True)
        others = [j for j in range(6) if j != i]
        nearer = [np.linalg.norm(points - old[j], axis=1) - np.linalg.norm(points - new[j], axis=1) for j in others]
        assert np.max(nearer) <= losses[i] <= max(np.linalg.norm(new[j] - old[j]) for j in others) + 2 * centroids.SLACK
    assert losses.sum() < 6 * np.linalg.norm(new - old, axis=1).max()


def one_edit(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("largest", [2000, 3])
def test_variants_equal_brute_force(spark, monkeypatch, largest):
    monkeypatch.setattr(spelling, "LARGEST_GROUP", largest)
    draw = np.random.default_rng(9)
    base = ["elephant", "élephant", "elephants", "aaaaaaa", "aaaaaaaa", "aaaaaaab", "baaaaaa", "transport", "transportation"]
    words = [w for n, w in enumerate(base) for _ in range(3 * 12 ** (n % 3))]
    for w in base * 12:  # made-up typing errors
        i = draw.integers(len(w))
        words += [[w[:i] + w[i + 1:], w[:i] + "a" + w[i:], w[:i] + "c" + w[i + 1:]][draw.integers(3)]] * draw.integers(1, 4)
    texts = [" ".join(words[i::5]) for i in range(5)] + [None, "", "Elephant, ELEPHANT-transport3 Élephant", "short words", "z" * 20_000, "z" * 20_000]
    docs = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int")
    count = Counter(w.lower() if w[0] != "É" else "Élephant" for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "") if len(w) > 6)
    count = {w: n for w, n in count.items() if n > 1}
    near = {w: sorted((v for v in count if one_edit(w, v)), key=lambda v: (-count[v], v)) for w in count}
    form = {w: v[0] for w, v in near.items() if v and count[v[0]] >= 10 * count[w]}
    got = {r["word"]: r for r in spelling.spelling_variants(docs).collect()}
    assert {w: (r["n"], r["n_near"], r["form"], r["form_n"]) for w, r in got.items()} == \
        {w: (n, len(near[w]), form.get(w), count.get(form.get(w))) for w, n in count.items()}
    for w in count:
        root = w
        while root in form:
            root = form[root]
        assert got[w]["root"] == root


def test_long_chains_of_forms_reach_their_root(spark):
    chain = ["aaaaaaa", "aaaaaab", "aaaaabb", "aaaabbb", "aaabbbb"]
    docs = spark.createDataFrame([(" ".join([w] * (2 * 10**i)),) for i, w in enumerate(chain)], "text string")
    assert {r["root"] for r in spelling.spelling_variants(docs).collect()} == {chain[-1]}
    assert spelling.spelling_variants(docs.where("false")).collect() == []


@pytest.fixture(scope="module")
def mixed(spark):
    draw = np.random.default_rng(4)
    rows = [(i, str(s), " ".join(["w"] * n)) for i, (s, n) in enumerate(zip(draw.choice(["a", "b", "c", "d"], 600, p=[.6, .3, .08, .02]),
                                                                        draw.integers(0, 90, 600)))]
    rows += [(1000, None, "no source here"), (1001, "a", None), (1002, "b", " \t "), (1003, "c", "x y " * 500), (1004, "empty", ""), (5, "a", rows[5][2])]
    return spark.createDataFrame([(*r, 7, "x") for r in rows], "doc_id long, source string, text string, position int, target string")


def test_mix_takes_each_source_to_its_target(mixed):
    order = curriculum.mix_documents(mixed, curriculum.cycling_schedule(mixed)).collect()
    own, taken, target = defaultdict(int), defaultdict(int), {}
    for r in mixed.collect():
        own[r["source"]] += len(re.findall(r"[^\x20\x09-\x0D]+", r["text"] or ""))
    for r in order:
        taken[r["source"]] += r["words"]
        target[r["source"]] = r["target"]
        assert r["source_size"] == own[r["source"]] and r["words"] <= r["size"] and (r["repeat"] or 0) < 3
    weights = dict(zip(["a", "b", "c", "d", "empty", None], [1, 2, 3, 1, 2, 3]))
    wanted, free = {}, {s for s in own}
    while free:  # limits first, the rest by weight
        level = (sum(own.values()) - sum(wanted.values())) / sum(weights[s] for s in free)
        over = [s for s in free if weights[s] * level > 3 * own[s]]
        wanted |= {s: 3 * own[s] for s in over} if over else {s: weights[s] * level for s in free}
        free -= set(over or free)
    assert target == pytest.approx(wanted)
    assert all(abs(taken[s] - wanted[s]) <= 0.5 for s in own)


def test_mix_follows_the_schedule_over_time_and_repeats_itself(spark, mixed):
    schedule = spark.createDataFrame([("a", 0.0, 1.0), ("a", 0.5, 0.0), ("a", 1.0, 0.0), ("b", 0.0, 0.0), ("b", 0.5, 0.0), ("b", 1.0, 1.0)],
                                     "source string, at double, weight double")
    order = curriculum.mix_documents(mixed, schedule).collect()
    taken = [r for r in order if r["repeat"] is not None]
    assert [r["position"] for r in taken] == sorted(r["position"] for r in taken) and order[:len(taken)] == taken
    assert {r["source"] for r in taken} == {"a", "b"}
    assert all((r["position"] < 0.5) == (r["source"] == "a") for r in taken)
    # Half of a falling weight's area lies before 1 - sqrt(1/2) of its stretch.
    early = sum(r["words"] for r in taken if r["source"] == "a" and r["position"] < 0.5 * (1 - 0.5**0.5))
    assert early == pytest.approx(taken[0]["target"] / 2, abs=100)
    assert curriculum.mix_documents(mixed.repartition(7), schedule).collect() == order
    assert curriculum.mix_documents(mixed.where("false"), schedule).collect() == []


def test_mix_of_one_source_takes_it_once(mixed):
    order = curriculum.mix_documents(mixed.where("source = 'c'"), curriculum.cycling_schedule(mixed)).where(F.col("size") > 0)
    assert {(r["repeat"], r["words"] == r["size"]) for r in order.collect()} == {(0, True)}
