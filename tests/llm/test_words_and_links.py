"""Phrases, spelling variants and judged urls against brute-force versions. All texts and addresses are made up."""

import random
import re
import zlib
from collections import Counter, defaultdict
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from casework.llm import collocations, spelling_variants, url_trust
from casework.llm.common import map_chunks
from casework.llm.url_trust import ALLOW, BLOCK, UrlRule


def _lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def _phrases(docs, least, top, covered=80):
    f, n = defaultdict(Counter), Counter()
    for lang, text in docs:
        for piece in re.split("[.,;:!?\n-\r]", _lower(text)):
            words = re.findall("[^ \t]+", piece)
            n[lang or "und"] += len(words)
            for k in range(1, 5):
                f[lang or "und"].update(zip(*[words[i:] for i in range(k)]))
    out = []
    for lang, counts in f.items():
        rows = []
        for phrase, a in counts.items():
            if len(phrase) < 2 or a < least:
                continue
            inside = lambda longer: any(longer[i : i + len(phrase)] == phrase for i in range(len(longer) - len(phrase) + 1))
            if any(len(o) > len(phrase) and b >= least and 100 * b >= covered * a and inside(o) for o, b in counts.items()):
                continue
            score, k = min((2_000_000 * a // (counts[phrase[:k]] + counts[phrase[k:]]), k) for k in range(1, len(phrase)))
            rows.append((-score, -a, " ".join(phrase).encode(), counts[phrase[:k]], counts[phrase[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, n[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:top], 1)]
    return sorted(out)


def test_phrases_equal_brute_force(spark):
    draw = random.Random(2)
    fixed = ["New York City", "as soon as possible", "é à", "x\x1cy z"]
    words = lambda k: " ".join(draw.choice(fixed) if draw.random() < 0.2 else draw.choice("abcdefgh") for _ in range(k))
    docs = [(draw.choice(["en", "fr", None]), draw.choice([". ", "\t", "\n", "! ", ""]).join(words(draw.randrange(12)) for _ in range(9))) for _ in range(300)]
    docs += [("en", None), ("fr", ""), (None, " \n.,"), ("de", "long words " * 3000), ("de", "a b c d\r" * 40)] * 2
    rows = spark.createDataFrame([(*d, "x") for d in docs], "lang string, text string, phrase string").repartition(7)
    for least, top in ((30, 2000), (5, 20)):
        found = collocations.mine_collocations(spark, rows, min_count=least, top=top)
        assert sorted(map(tuple, found.collect())) == _phrases(docs, least, top)


def test_scores_of_huge_counts_are_exact(spark):
    big = 9_000_000_000_000_000
    assert spark.sql(f"SELECT (CAST(2000000 AS DECIMAL(7,0)) * CAST({big}L AS DECIMAL(20,0))) div (CAST({big + 1}L AS DECIMAL(20,0)) + CAST({big}L AS DECIMAL(20,0)))").first()[0] == 999_999


def test_no_documents_give_no_phrases_and_no_words(spark):
    rows = spark.createDataFrame([], "doc_id long, lang string, text string")
    assert collocations.mine_collocations(spark, rows).count() == 0
    assert spelling_variants.group_variants(spark, rows).count() == 0


def test_words_are_counted_only_once_their_pairs_are_common():
    batch = pa.RecordBatch.from_arrays([pa.array([b"a b a B. c", None], pa.binary()), pa.array(["x", "y"])], ["text", "lang"])
    counts = [n for part in collocations._count_pairs(iter([batch])) for n in part.column("n").to_pylist()]
    assert sorted(counts) == [1, 2]


def _near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _variants(docs):
    n = Counter()
    for doc_id, text in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = _lower(run)
            h = zlib.crc32(f"{doc_id}:{run}".encode())
            n[run[: h % len(run)] + run[h % len(run) + 1 :] if h % 199 == 0 else run] += 1
    n = {w: c for w, c in n.items() if len(w) >= 6 and c >= 5}
    near = {w: [o for o in n if abs(len(o) - len(w)) < 2 and _near(w, o)] for w in n}
    best = {w: min(others, key=lambda o: (-n[o], o)) for w, others in near.items() if others}
    form = {w: o for w, o in best.items() if n[o] >= 5 * n[w]}
    out = []
    for w in n:
        root = w
        while root in form:
            root = form[root]
        out.append((w, form.get(w), root, n[w], len(near[w]), n[form[w]] if w in form else None))
    return sorted(out)


def test_variants_equal_brute_force(spark, monkeypatch):
    draw, texts = random.Random(4), []
    stems = ["".join(draw.choice("abéÿ×") for _ in range(draw.randrange(6, 10))) for _ in range(40)] + ["aaaaaa", "aaaaaaa", "abababab"]

    def damaged(word):
        for _ in range(draw.choice([0, 0, 0, 0, 1, 1, 2, 3])):
            at = draw.randrange(len(word))
            word = word[:at] + draw.choice(["", "a", "b", "ab"]) + word[at + 1 :]
        return word.upper() if draw.random() < 0.1 else word

    for k in range(400):
        texts.append((k, " ".join(damaged(draw.choice(stems[: draw.randrange(1, len(stems) + 1)])) for _ in range(60)) + "日本 x1y"))
    texts += [(900, None), (901, ""), (902, "z" * 5000 + " "), (903, ("q" * 4000 + " ") * 6 + ("q" * 4001 + " ") * 40)]
    rows = spark.createDataFrame([(*t, 1) for t in texts], "doc_id long, text string, n int").repartition(5)
    expected = _variants(texts)
    assert sum(r[1] is not None for r in expected) > 20 and any(r[1] != r[2] for r in expected if r[1])
    assert sorted(map(tuple, spelling_variants.group_variants(spark, rows).collect())) == expected
    monkeypatch.setattr(spelling_variants, "TILE_LETTERS", 64)  # many tiles for each half
    assert sorted(map(tuple, spelling_variants.group_variants(spark, rows).collect())) == expected


RULES = [UrlRule(ALLOW, "com"), UrlRule(BLOCK, "shop.com", "/en/"), UrlRule(ALLOW, "www.shop.com", "/en/"), UrlRule(BLOCK, "bad.org")]


def test_longest_rule_decides(spark):
    expected = {
        "HTTP://WWW.Shop.com/en/a?x#y": ("www.shop.com", "/en/a", "www.shop.com/en/", ALLOW),
        "http://m.shop.com/en/": ("m.shop.com", "/en/", "shop.com/en/", BLOCK),
        "http://shop.com/EN/": ("shop.com", "/EN/", "com/", ALLOW),
        "http://myshop.com/en/": ("myshop.com", "/en/", "com/", ALLOW),
        "http://shop.com": ("shop.com", "", None, ALLOW),
        "http://x.com#/en/": ("x.com", "", None, ALLOW),
        "shop.com/en/": ("", "", None, ALLOW),
        "a://b.net/c://d.com/": ("b.net", "/c://d.com/", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    urls = list(expected)
    pages = spark.createDataFrame([(k, u, None, "x") for k, u in enumerate(urls)] * 2, "page_id long, url string, html string, host string")
    found = url_trust.judge_urls(spark, pages, RULES).collect()
    assert len(found) == 2 * len(urls) and {urls[r[0]]: tuple(r)[1:] for r in found} == expected
    assert url_trust.judge_urls(spark, pages.limit(0), RULES).count() == 0


def test_trust_follows_links_and_distrust_runs_against_them(spark):
    """Equals a plain power iteration; hosts that link to blocked ones go, hosts that trusted ones link to stay."""
    links = {"good.com": ["new.net", "mixed.net"], "farm.net": ["bad.org"], "ring.net": ["farm.net"], "mixed.net": ["bad.org"], "bad.org": ["new.net"], "far.net": []}
    pages = [(k, f"https://{h}/p", " ".join(f"<a HREF = '//{t.upper()}/x'>" for t in ts) + f'<a href="/in">{h}</a>') for k, (h, ts) in enumerate(links.items())]
    rows = spark.createDataFrame(pages, "page_id long, url string, html string")
    hosts = sorted({*links, "new.net"})
    expected = {}
    for kind, seed, edges in (
        ("trust", "good.com", {h: ts for h, ts in links.items()}),
        ("distrust", "bad.org", {t: [h for h, ts in links.items() if t in ts] for t in hosts}),
    ):
        total = now = {h: float(h == seed) for h in hosts}
        for _ in range(20):
            now = {h: sum(0.85 * now[g] / len(ts) for g, ts in edges.items() if h in ts) for h in hosts}
            total = {h: total[h] + now[h] for h in hosts}
        expected[kind] = total
    seeds = spark.createDataFrame([("good.com", 1.0, 0.0), ("bad.org", 0.0, 1.0)], "host string, trust double, distrust double")
    found = {r["host"]: r for r in url_trust.spread(spark, url_trust.host_links(rows), seeds).collect()}
    for kind, masses in expected.items():
        assert all(abs((found[h][kind] if h in found else 0) - m) < 1e-9 for h, m in masses.items())
    verdicts = {r["host"]: r["verdict"] for r in url_trust.judge_urls(spark, rows, RULES, margin=0.3).collect()}
    assert verdicts == {"good.com": ALLOW, "farm.net": BLOCK, "ring.net": BLOCK, "mixed.net": ALLOW, "bad.org": BLOCK, "far.net": ALLOW}


def test_tasks_return_the_memory_they_used():
    held = lambda: int(re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1]) / 1024

    def make():
        np.ones(30 << 20, np.uint8)  # once so much was freed, the C library keeps up to twice as much for later
        words = [bytes(2000) for _ in range(25_000)]
        return lambda batch: batch if words else None

    task = map_chunks(SimpleNamespace(mapInArrow=lambda run, schema: run), make, "n long")
    before = held()
    assert [b.num_rows for b in task(iter([pa.record_batch({"n": [1, 2]})]))] == [2]
    assert held() - before < 20
