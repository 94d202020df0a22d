"""Operators on texts against short, slow versions of the same thing.

All texts, addresses and numbers are made up.
"""

from __future__ import annotations

import collections
import math
import random
import re
import zlib

import pytest
import zstandard

from graphloom.llm import line_dedup, personal_data, piecewise_hash, quality

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _is_valid(kind, found):
    digits = [int(d) for d in re.findall("[0-9]", found)]
    if kind == "ip":
        return max(map(int, found.split("."))) <= 255
    if kind == "card":
        doubled = [2 * d - 9 * (d > 4) for d in digits[-2::-2]]
        return 12 <= len(digits) <= 19 and (sum(doubled) + sum(digits[::-2])) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


@pytest.mark.parametrize("alphabet", ["0123456789 -", "0129.. +()", "a1Z_.@@-%é ", "0123456789.@+- a\n", "07.", "٣5+ .5-"])
def test_strict_matches_equal_the_patterns(alphabet):
    draw = random.Random(alphabet)
    n_valid = 0
    for _ in range(4000):
        text = "".join(draw.choices(alphabet, k=draw.randint(0, 60)))
        want = {(k, *m.span(), _is_valid(k, m[0])) for k, p in PATTERNS.items() for m in re.finditer(p, text)}
        assert {(*span, ok) for span, ok in personal_data.strict_matches(text)} == want, text
        n_valid += sum(ok for *_, ok in want)
    assert n_valid > 10


def _plain_signature(raw, level):
    values = [zlib.crc32(bytes([b, 17])) | 1 for b in range(256)]
    signature, begin = "", 0
    for i in range(len(raw)):
        rolling = sum(values[raw[i - j]] * 0x9E3779B1**j for j in range(min(8, i + 1))) % 2**32
        if rolling < 2 ** (32 - level) or i + 1 - begin == 8 << level or i + 1 == len(raw):
            signature += piecewise_hash._SYMBOLS[zlib.crc32(raw[begin : i + 1]) >> 26]
            begin = i + 1
    return signature


def _edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_piecewise_fingerprints_and_their_likeness(spark):
    draw = random.Random(10)
    texts = ["".join(draw.choices("abcdefgh é\n", k=n)) for n in (1, 7, 64, 65, 900, 2500, 5000)]
    texts += [texts[5][:2000] + texts[4], texts[6][:2400], texts[5].replace("a", "b", 9)]
    prints = []
    for text in texts:
        raw, level = text.encode(), 0
        while 64 << level < len(raw):
            level += 1
        prints.append((level, _plain_signature(raw, level), _plain_signature(raw, level + 1)))
        assert piecewise_hash.fingerprint(text) == "{}:{}:{}".format(*prints[-1])

    def alike(a, b):
        # Signatures of the same level can be compared: a print has its own and the next one.
        common = [(x, y) for i, x in enumerate(a[1:], a[0]) for j, y in enumerate(b[1:], b[0]) if i == j]
        return max((1 - _edit_distance(x, y) / max(len(x), len(y)) for x, y in common), default=0.0)

    pairs = [(a, b) for a in prints for b in prints]
    rows = spark.createDataFrame([(i, *("{}:{}:{}".format(*p) for p in pair)) for i, pair in enumerate(pairs)], "i int, a string, b string")
    found = rows.select("i", piecewise_hash.likeness(rows.a, rows.b).alias("likeness")).orderBy("i").collect()
    assert [r.likeness for r in found] == pytest.approx([alike(*pair) for pair in pairs])


def test_boilerplate_is_what_many_pages_of_a_site_share(spark):
    draw = random.Random(11)
    pages = []
    for i in range(300):
        host = draw.choice(["big.example"] * 5 + [f"s{draw.randrange(40)}.example"])
        lines = [f"line {int(draw.paretovariate(0.7)) % 500}" for _ in range(draw.randrange(12))]
        pages.append((i, host, lines))
    n_pages = collections.Counter(host for _, host, _ in pages)
    holding = collections.Counter((host, line) for _, host, lines in pages for line in set(lines))
    want = {}
    for i, host, lines in pages:
        kept = [x for x in lines if holding[host, x] < 2 or holding[host, x] <= 0.3 * n_pages[host]]
        want[i] = (host, n_pages[host], len(lines), len(lines) - len(kept), "\n".join(kept))
    html = [(i, f"https://{host}/{i}", "".join(f"<p>{x}</p>" for x in lines)) for i, host, lines in pages]
    rows = line_dedup.drop_site_boilerplate(spark.createDataFrame(html, "page_id long, url string, html string")).collect()
    assert {r[0]: tuple(r[1:]) for r in rows} == want
    assert 0 < sum(r.n_dropped for r in rows) < sum(r.n_lines for r in rows)


def test_scores_follow_from_the_compressed_sizes(spark):
    model = quality.QualityModel(
        b"the sea was calm and people walked home " * 9, b"BUY NOW $$$ click here 100% free " * 9,
        (0.01, 0.4, 0.0, 0.2, 0.0), (0.1, 0.3, 0.02, 0.3, 0.05), (2.0, -0.5, 0.3, 0.1, 0.2, 0.4),
    )
    texts = ["people walked home", "click here $$$ BUY NOW", "", "é" * 3000, "the sea was calm " * 300, None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in quality.score_quality(docs, model).collect():
        raw = (texts[row.doc_id] or "").encode()
        good, bad = 0, 0
        for at in range(0, len(raw), 1000):
            sizes = [
                len(zstandard.ZstdCompressor(
                    level=3, dict_data=zstandard.ZstdCompressionDict(d), write_content_size=False, write_dict_id=False
                ).compress(raw[at : at + 1000]))
                for d in (model.good, model.bad)
            ]
            good, bad = good + sizes[0], bad + sizes[1]
        gain, ratio = (bad - good) / max(good + bad, 1), max(good + bad, 1) / 2 / (len(raw) + 20)
        z = model.weights[-1]
        for x, mean, scale, weight in zip((gain, ratio, gain**2, ratio**2, gain * ratio), model.means, model.scales, model.weights):
            z += weight * min(max((x - mean) / scale, -6), 6)
        assert row.score == pytest.approx(1 / (1 + math.exp(-z)))
