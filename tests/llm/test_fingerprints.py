"""Fingerprint groups against plain bit counts and a comparison of all pairs."""

import random
import re

import numpy as np
import pytest
import xxhash

from tripwright.llm import fingerprints


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(codes):
    """The smallest place that each place reaches."""
    group = list(range(len(codes)))
    for i, a in enumerate(codes):
        for j, b in enumerate(codes[:i]):
            if bin(a ^ b).count("1") <= 3 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def families(seed, sizes):
    """Fingerprints made up for the test: families of some flipped bits each, and loners."""
    rng = random.Random(seed)
    codes = []
    for size in sizes:
        family = [rng.getrandbits(64)]
        while len(family) < size:
            code = rng.choice(family)
            for bit in rng.sample(range(64), rng.choice((1, 2, 2, 3, 3, 3, 3, 3, 4))):
                code ^= 1 << bit
            family.append(code)
        codes += family
    return list(dict.fromkeys(codes))


def test_every_document_gets_its_group(spark, documents, odd_texts):
    rng = random.Random(5)
    base = [rng.choice(["tram", "line", "north", "stop", "late", "Depot"]) + str(rng.randint(0, 99)) for _ in range(400)]
    near = [" ".join(base[:i] + ["changed"] + base[i + 1 :]) for i in range(0, 400, 40)]
    texts = [*odd_texts, " ".join(base), *near, " ".join(base).upper()]
    rows = [(i, t, "en", "web", 0) for i, t in enumerate(texts)] + [(None, near[0], "en", "web", 0), (3, "one", None, None, None)]
    codes = [plain_fingerprint(r[1]) for r in rows]
    expected = plain_groups(codes)
    ids = lambda group: min((rows[i][0] for i in range(len(rows)) if expected[i] == group and rows[i][0] is not None), default=None)
    got = fingerprints.group_by_fingerprint(documents(rows)).collect()
    key = lambda r: tuple((v is None, v) for v in r)
    assert sorted(map(tuple, got), key=key) == sorted(((r[0], f"{c:016x}", ids(g)) for r, c, g in zip(rows, codes, expected)), key=key)


@pytest.mark.parametrize("part", [4096, 8])
def test_families_are_found_whole(spark, part):
    """Trees of 8 cut most shards of a family into parts, whose links must not get lost."""
    codes = families(2, [150, 40, 1, 1, 1, 25, *[1] * 60])
    signed = np.array(codes, np.uint64).view(np.int64).tolist()
    table = spark.createDataFrame([(c,) for c in signed], "code long")
    roots = {r.node: r.root for r in fingerprints.near_fingerprints(table, part).collect()}
    groups = {}
    for place, group in enumerate(plain_groups(codes)):
        groups.setdefault(group, []).append(signed[place])
    assert max(map(len, groups.values())) > 50
    for members in groups.values():
        assert {roots.get(m, m) for m in members} == {min(members)}


def test_trees_find_all_near_fingerprints():
    codes = np.array(families(4, [300, 1, 1, 80]), np.uint64)
    cells = np.sort(np.arange(len(codes)) % 3)
    search, node = fingerprints.Trees(cells, codes).near(cells, codes)
    near = (np.bitwise_count(codes[:, None] ^ codes) <= 3) & (cells[:, None] == cells)
    assert sorted(zip(search.tolist(), node.tolist())) == list(map(tuple, np.argwhere(near).tolist()))


def test_empty_table(documents):
    assert fingerprints.group_by_fingerprint(documents([])).collect() == []
