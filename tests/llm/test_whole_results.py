"""Whole results of the document operators against plain Python over made-up texts."""

import random
import re
from itertools import combinations

import pytest

from cardwatch.llm import mixing
from cardwatch.llm.decontamination import find_benchmark_text
from cardwatch.llm.mixing import mix_sources
from cardwatch.llm.near_duplicates import near_duplicates

LETTERS = "abcdefghijklmnopqrstuvwxyzABC"


def shingles(text, width):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i:i + width]) for i in range(max(len(found) - width + 1, min(len(found), 1)))}


def plain_components(texts, width):
    """Each text's set size and the smallest index reachable from it, from all pairs."""
    sets = [shingles(t, width) for t in texts]
    home = list(range(len(texts)))
    linked = [(i, j) for i, j in combinations(range(len(texts)), 2)
              if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    while any(home[i] != home[j] for i, j in linked):
        for i, j in linked:
            home[i] = home[j] = min(home[i], home[j])
    return [(len(s), h) for s, h in zip(sets, home)]


def test_groups_around_the_limit_equal_those_of_all_pairs(spark):
    pick = random.Random(12)
    texts = []
    for _ in range(12):
        base = ["".join(pick.choices(LETTERS, k=4)) for _ in range(pick.randrange(90, 160))]
        texts.append(" ".join(base))
        for replaced in range(8):
            # the last words differ, by shares that lie closely around the limit
            end = len(base) - 6 - 2 * replaced
            texts.append("\t".join(base[:end] + ["".join(pick.choices(LETTERS, k=5)) for _ in base[end:]]))
    texts += [texts[0].upper(), texts[0] + " more", "one two", "ONE\ntwo", "two one", "", None, " "]
    pick.shuffle(texts)
    found = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), shingle_words=4)
    expected = plain_components(texts, 4)
    assert 30 < len({home for _, home in expected}) < len(texts) - 30
    assert sorted((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in found.collect()) == [
        (i, n, home, home == i) for i, (n, home) in enumerate(expected)]


def item_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def windows_of(words, width=10):
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)} if len(words) >= width else {tuple(words)} - {()}


def test_benchmark_hits_equal_a_plain_search(spark):
    pick = random.Random(5)
    # few different words, so that windows nearly match, overlap and repeat
    run = lambda n: [pick.choice(["red", "Blue", "7", "über", "x"]) for _ in range(n)]
    items = [run(n) for n in (1, 2, 3, 5, 9, 10, 11, 14, 30)]
    texts = []
    for _ in range(150):
        parts = [run(pick.randrange(12)) if pick.random() < 0.6 else pick.choice(items[3:]) for _ in range(pick.randrange(5))]
        texts.append(pick.choice([" ", ", ", "\n-"]).join(w for part in parts for w in part))
    texts += [None, "", "...", " ".join(items[8]).upper()]
    benchmark = [(f"q{i}", " ".join(words)) for i, words in enumerate(items)] + [("empty", ""), ("null", None)]
    found = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in find_benchmark_text(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
        spark.createDataFrame(benchmark, "item_id string, text string")).collect()}
    for i, text in enumerate(texts):
        words, hit, names = item_words(text), set(), set()
        for name, item in benchmark:
            for window in windows_of(item_words(item)):
                for start in range(len(words) - len(window) + 1):
                    if tuple(words[start:start + len(window)]) == window:
                        hit.update(range(start, start + len(window)))
                        names.add(name)
        assert found[i] == (len(words), len(hit), sorted(names)), text


@pytest.mark.parametrize("weighted", [False, True])
def test_the_lowest_ranks_are_taken(spark, weighted, monkeypatch):
    monkeypatch.setattr(mixing, "BINS", 8)
    pick = random.Random(3)
    rows = [(i, " ".join(["w"] * pick.randrange(1, 30)), pick.choice(["a", "b", "c", "d", None]), pick.uniform(0.2, 5)) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, worth double")
    weight = "worth" if weighted else None
    plan = {r.doc_id: r for r in mix_sources(docs, weight_col=weight).collect()}
    sized = mixing._sized(docs, "doc_id", "text", "source", weight)
    odds = {r.id: r.draw for r in sized.selectExpr(
        "id", "(shiftrightunsigned(xxhash64(key, 17), 11) + 0.5) / power(2D, 53) AS draw").collect()}
    total = sum(r.size for r in plan.values())
    assert sum({r[2]: plan[r[0]].target for r in rows}.values()) == pytest.approx(1.5 * total)
    for source in ("a", "b", "c", "d", None):
        own = [r for r in rows if r[2] == source]
        target = plan[own[0][0]].target
        copies, chance = divmod(target / plan[own[0][0]].source_size, 1)
        left = target - copies * plan[own[0][0]].source_size
        inclusion = lambda r: chance / (1 - chance) * (r[3] if weighted else 1)
        for i, *_ in sorted(own, key=lambda r: odds[r[0]] / (1 - odds[r[0]]) / inclusion(r) if chance else 0):
            taken = chance > 0 and plan[i].size / 2 <= left
            assert plan[i].repeats == copies + taken, (source, i)
            left = left - plan[i].size if taken else -1
