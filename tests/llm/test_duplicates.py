"""Exact, near and boilerplate duplicates, against brute-force versions."""

from __future__ import annotations

import random
import re
import time
from itertools import combinations

import pytest

from graphloom.llm import exact_dedup, line_dedup, piecewise_hash, simhash

SCHEMA = "doc_id long, text string, keep_id string, fingerprint string"


def _docs(spark, texts, first=0):
    return spark.createDataFrame([(first + i, t, None, "x") for i, t in enumerate(texts)], SCHEMA)


def _components(prints, most_bits):
    label = list(range(len(prints)))
    for i, j in combinations(range(len(prints)), 2):
        if (prints[i] ^ prints[j]).bit_count() <= most_bits and label[i] != label[j]:
            old, new = max(label[i], label[j]), min(label[i], label[j])
            label = [new if x == old else x for x in label]
    return label


def test_exact_groups_ignore_white_space_only(spark):
    texts = ["a  b", "a b", "a\n\tb", "A b", "", None, " ", "a b ", "same prefix " * 30 + "x", "same prefix " * 30 + "y"]
    rows = exact_dedup.exact_groups(_docs(spark, texts), hash_all=True).orderBy("doc_id").collect()
    normal = [re.sub(r"[ \t-\r]+", " ", t or "") for t in texts]
    for row, text in zip(rows, normal, strict=True):
        same = [i for i, other in enumerate(normal) if other == text]
        assert (row.keep_id, row.group_size, row.kept) == (same[0], len(same), row.doc_id == same[0])


def test_unique_texts_are_not_hashed(spark):
    rows = exact_dedup.exact_groups(_docs(spark, ["one", "three", "three"])).orderBy("doc_id").collect()
    assert [r.text_sha256 is None for r in rows] == [True, False, False]


def test_drop_copies_keeps_columns_and_rows_without_id(spark):
    docs = _docs(spark, ["x", "x", "y"]).union(spark.createDataFrame([(None, "x", None, "x")], SCHEMA))
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["0", "2", "None"]
    assert exact_dedup.drop_copies(docs.limit(0)).count() == 0


@pytest.mark.parametrize("drop", [exact_dedup.drop_copies, simhash.keep_one_per_group])
def test_a_shared_id_loses_no_text(spark, drop):
    """Row 3 stands for one text and repeats another one."""
    one, two = "first text of some words", "another one that differs from it"
    docs = spark.createDataFrame([(i, t, None, "x") for i, t in [(1, one), (3, two), (3, one), (4, two)]], SCHEMA)
    assert sorted((r.doc_id, r.text) for r in drop(docs).collect()) == sorted([(1, one), (3, two), (3, one)])


def test_fingerprint_bits_are_majorities():
    import xxhash

    text = "The quick  brown\tfox jumps over the lazy DOG the quick brown fox"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(len(words) - 3)]
    want = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text) == want
    assert simhash.fingerprint(" \n") == 0
    assert simhash.fingerprint("Two words") == xxhash.xxh64_intdigest("two words", 42)


@pytest.mark.parametrize("tile", [4096, 8])
def test_links_connect_exactly_what_is_near(spark, monkeypatch, tile):
    """Dense groups, chains and far values; small tiles force large buckets to split."""
    monkeypatch.setattr(simhash, "TILE", tile)
    draw = random.Random(5)
    prints = {0, 2**64 - 1}
    for _ in range(12):
        at = draw.getrandbits(64)
        for _ in range(draw.choice([1, 3, 40])):
            prints.add(at)
            at ^= sum(1 << b for b in draw.sample(range(64), draw.choice([1, 3, 4, 5])))
    prints = sorted(prints)
    table = spark.createDataFrame([(simhash._signed(p),) for p in prints], "fingerprint long")
    links = [(r.a % 2**64, r.b % 2**64) for r in simhash.near_links(table).collect()]
    assert all((a ^ b).bit_count() <= 4 * len(prints) for a, b in links)
    place, label = {p: i for i, p in enumerate(prints)}, list(range(len(prints)))
    for a, b in links:
        old, new = sorted((label[place[a]], label[place[b]]), reverse=True)
        label = [new if x == old else x for x in label]
    assert label == _components(prints, 4)


def test_near_groups_equal_brute_force(spark):
    draw = random.Random(3)
    words = ["alpha", "beta", "gamma", "delta", "eps", "zeta", "eta", "theta"]
    base = [" ".join(draw.choices(words, k=150)) for _ in range(6)]
    texts = [*base, *(b + " end" for b in base), *(b.replace("beta", "BETA", 3) for b in base), "", None, "one"]
    rows = simhash.near_groups(_docs(spark, texts, 10)).orderBy("doc_id").collect()
    want = _components([simhash.fingerprint(t or "") for t in texts], 4)
    assert [r.component_id - 10 for r in rows] == want
    kept = simhash.keep_one_per_group(_docs(spark, texts, 10)).collect()
    assert sorted(r.doc_id - 10 for r in kept) == sorted(set(want))


def test_piecewise_fingerprints_tell_edits_from_other_texts(spark):
    draw = random.Random(8)
    texts = ["".join(draw.choices("abcdefgh é\n", k=n)) for n in (3000, 900, 5000, 40, 3000)] + ["", None, "ab" * 2000, "x"]
    rows = piecewise_hash.fingerprint_with_edits(_docs(spark, texts).repartition(4)).orderBy("doc_id").collect()
    assert [r.n_chars for r in rows] == [len(t or "") for t in texts]
    for i, row in enumerate(rows):
        text, following = texts[i] or "", texts[i - 1] or ""
        assert row.edited_fingerprint == piecewise_hash.fingerprint(piecewise_hash.edited(text, following))
        if len(text) > 500:
            assert row.near_edited > 0.4 and row.near_next < 0.3
    alone = piecewise_hash.fingerprint_with_edits(_docs(spark, ["only one here"])).collect()
    assert [r.near_next for r in alone] == [1.0]
    assert piecewise_hash.fingerprint_with_edits(_docs(spark, ["x"]).limit(0)).count() == 0


def test_piecewise_fingerprints_show_number_and_order_of_repeats():
    """Both lines are made up, and have a place where chunks end."""
    one, two = "hbhhdhbhddbfcghfa  fdfhehfd dfaeagaabbed\n", "d gbfbgfha chdhaae eebedhgebb fchbehaaab\n"
    for line in (one, two):
        prints = [piecewise_hash.fingerprint(line * n) for n in (600, 601, 700)]
        assert len(set(prints)) == 3
        assert max(map(len, prints)) < 200
    first = (one + two) * 200
    assert piecewise_hash.fingerprint(first + one * 50 + two * 50) != piecewise_hash.fingerprint(first + two * 50 + one * 50)


def test_site_boilerplate_goes_and_content_stays(spark):
    pages = [
        (i, f"https://User@Site.example:80/p{i}", f"<nav>Menu</nav><p>Story {i}</p><script>x</script><footer>Fish &amp; Co</footer>")
        for i in range(6)
    ]
    pages += [(10, "http://other.example/", "<p>Menu</p>"), (11, "not a url", None), (12, None, "<p>Menu")]
    rows = line_dedup.drop_site_boilerplate(spark.createDataFrame(pages, "page_id long, url string, html string"))
    found = {r.page_id: r for r in rows.collect()}
    assert len(found) == len(pages)
    assert [found[i].text for i in range(6)] == [f"Story {i}" for i in range(6)]
    assert (found[0].host, found[0].host_pages, found[0].n_lines, found[0].n_dropped) == ("site.example", 6, 3, 2)
    assert (found[10].text, found[11].text, found[12].text) == ("Menu", "", "Menu")


@pytest.mark.parametrize("part", ["<!--", "<script>", "<p", "<", "</p", "<head>", "<title", "</script "])
def test_broken_pages_take_linear_time(spark, part):
    page = "<p>Story</p>" + part * (1_000_000 // len(part))
    pages = spark.createDataFrame([(1, "http://a.example/", page)], "page_id long, url string, html string")
    started = time.monotonic()
    assert line_dedup.drop_site_boilerplate(pages).first().text.startswith("Story")
    assert time.monotonic() - started < 20


def test_the_share_of_pages_decides_on_small_sites_too(spark):
    pages = [(i, "http://two.example/", f"<p>Story {i}</p><p>Footer</p>") for i in range(2)]
    pages += [(10 + i, "http://six.example/", f"<p>Story {i}</p>" + "<p>Footer</p>" * (i < 2)) for i in range(6)]
    pages += [(20 + i, "http://seven.example/", f"<p>Story {i}</p>" + "<p>Twice</p>" * (i < 2)) for i in range(7)]
    rows = line_dedup.drop_site_boilerplate(spark.createDataFrame(pages, "page_id long, url string, html string"))
    text = {r.page_id: r.text for r in rows.collect()}
    assert (text[0], text[1], text[10], text[11]) == ("Story 0", "Story 1", "Story 0", "Story 1")
    assert text[20] == "Story 0\nTwice"
