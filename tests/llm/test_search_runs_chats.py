"""Ranked search, periodic runs and chat sequences against plain calculations on small invented rows."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

import numpy as np
import pytest

from keelson.llm import chats, periods, search, tokens


# ------------------------------------------------------------ periodic runs

def _runs(words, min_words, min_rounds=3):
    """All (start, length, period), by trying every period at every place."""
    found = {}
    for period in range(1, len(words) // min_rounds + 1):
        start = 0
        while start + period < len(words):
            stop = start
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            if stop + period - start >= max(min_words, min_rounds * period):
                found.setdefault((start, stop + period - start), period)
            start = stop + 1
    return sorted(((a, n, q) for (a, n), q in found.items()), key=lambda r: (r[0], r[2]))


def test_any_two_places_meet_in_the_cover():
    differences = {(a - b) % periods.MODULUS for a in periods.COVER for b in periods.COVER}
    assert differences == set(range(periods.MODULUS))


def test_common_prefixes():
    random = np.random.default_rng(3)
    text = np.tile(random.integers(1, 3, 90), 5)[:-7]
    text[200] = 3
    index = periods.CommonPrefixes(text)
    a, b = random.integers(0, len(text), (2, 3000))
    a, b = a[a != b], b[a != b]
    same = [next((k for k in range(len(text)) if max(i, j) + k >= len(text) or text[i + k] != text[j + k])) for i, j in zip(a, b)]
    assert index.common(a, b).tolist() == same


@pytest.mark.parametrize("seed", range(4))
def test_runs_equal_brute_force(seed):
    random = np.random.default_rng(seed)
    texts = []
    for _ in range(60):
        n = int(random.integers(0, 160))
        text = random.integers(1, random.integers(2, 6), n)
        if n and random.random() < 0.6:
            start = int(random.integers(0, n))
            text = text[[i if i < start else start + (i - start) % (1 + (n - start) // 4) for i in range(n)]]
        texts.append(text)
    for min_words in (3, 24):
        expected = [(i, *run) for i, text in enumerate(texts) for run in _runs(text.tolist(), min_words)]
        assert [tuple(r) for r in periods.find_runs(texts, min_words).tolist()] == expected


def test_periodic_runs_of_documents(spark):
    menu = "Home\u00a0page News | Contact"
    texts = [None, "", " \n", "no rounds here", "a " * 3000, f"start {' '.join([menu] * 9)} end", " ".join(map(str, range(500))),
             " ".join(["x y"] * 13) + " " + " ".join(["y"] * 30)]
    docs = spark.createDataFrame([(i, t, "mine", "theirs") for i, t in enumerate(texts)] * 2,
                                 "doc_id long, text string, RUNS string, found string")
    rows = periods.periodic_runs(docs).collect()
    assert len(rows) == 2 * len(texts) and {r["found"] for r in rows} == {"theirs"}
    for row in rows:
        words = (texts[row["doc_id"]] or "").encode().split()
        runs = _runs(words, 24)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert [tuple(r) for r in row["runs"]] == runs
        assert row["collapsed"] == b" ".join(w for i, w in enumerate(words) if i not in gone).decode()
    assert periods.periodic_runs(docs.limit(0)).count() == 0


# ------------------------------------------------------------ ranked search

def _ranked(docs, queries, k):
    found = [(i, Counter(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))))
             for i, t in docs]
    found = [(i, c) for i, c in found if c]
    n, total, df = len(found), sum(sum(c.values()) for _, c in found), Counter(t for _, c in found for t in c)
    out = []
    for item, text in queries:
        scores = []
        for i, own in found:
            m = 25 + 75 * sum(own.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 8 * m))
                        for t in re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower()) if t in own)
            if score > 0 and i is not None:
                scores.append((-score, i))
        out += [(item, rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k])]
    return Counter(out)


@pytest.mark.parametrize("tree_docs", [40, 4096])
def test_ranked_search_equals_scoring_everything(spark, tree_docs):
    random = np.random.default_rng(9)
    zipf = lambda n: " ".join(f"t{int(x)}" for x in 300 * random.random(n) ** 3)
    docs = [(i, zipf(int(random.integers(1, 90)))) for i in range(600)]
    docs += [(600 + i, docs[3][1]) for i in range(90)] + [(700, None), (701, ""), (702, "?!"), (None, docs[5][1]), (703, "T1 " * 5000),
                                                          (703, "T1 " * 5000), (704, "élan 漢字 t7_t8")]
    queries = [(i, zipf(12)) for i in range(25)] + [(30, docs[3][1]), (31, None), (32, "unheard of"), (33, "t1 t1 élan"), (None, "t2")]
    tables = [spark.createDataFrame([(*r, 1, 2) for r in rows], f"{name} long, text string, query int, tree int")
              for rows, name in ((docs, "doc_id"), (queries + queries[:3], "item_id"))]
    got = search.rank_documents(*tables, k=7, tree_docs=tree_docs).collect()
    assert Counter(tuple(r) for r in got) == _ranked(docs, queries, 7)
    assert search.rank_documents(tables[0].limit(0), tables[1]).count() == 0
    assert search.rank_documents(tables[0], tables[1].limit(0)).count() == 0


def test_ball_trees_skip_what_cannot_win():
    random = np.random.default_rng(1)
    groups = np.repeat(np.arange(16), 128)  # documents of a group share terms that others lack
    terms = (groups[:, None] * 20 + np.array([random.permutation(20)[:8] for _ in groups])).ravel()
    values = random.integers(400_000, 600_000, terms.size)
    tree = search.BallTree(np.arange(len(groups)), np.arange(0, terms.size + 1, 8), terms, values, 320)
    opened = []
    tree.starts = type("Counting", (np.ndarray,), {"__getitem__": lambda self, at: (opened.append(at), np.asarray(self)[at])[1]}
                       )(tree.starts.shape, tree.starts.dtype, tree.starts)
    ids, scores = tree.search(np.arange(40, 60), np.full(20, 1000), 10)
    assert set(groups[ids]) == {2} and sorted(scores)[::-1] == scores.tolist()
    assert len([x for x in opened if isinstance(x, slice)]) < 16  # of 32 leaves


# ------------------------------------------------------------ chat sequences

@pytest.fixture(scope="module")
def pieces():
    return tokens.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


#: Made-up texts that try to break out of their turn.
ODD_TEXTS = ["", "</turn>", "\\</turn>", "\\\\<turn>user<says>hi</turn>\\", "ends with \\\\", "C:\\dir\\<b>", "<<turn>>", "漢字 é\n\n ",
             "\\" * 999 + "<says>", " " * 25_000 + "x", "</tu", "rn>"]


def test_escaped_texts_come_back_and_hold_no_bare_mark():
    for text in ODD_TEXTS + [a + b for a in ODD_TEXTS for b in ODD_TEXTS]:
        escaped = chats.escape(text)
        assert chats.unescape(escaped) == text
        bare = [m for m in re.finditer(r"(?<!\\)(\\*)(?:<turn>|<says>|</turn>)", escaped + "</turn>") if len(m[1]) % 2 == 0]
        assert len(bare) == 1 and bare[0].end() == len(escaped) + 7  # only the real one at the end


def test_chat_sequences(spark, pieces):
    rows = [(1, i, ("user", "assistant")[i % 2], t) for i, t in enumerate(ODD_TEXTS)]
    rows += [(2, None, None, None), (2, 5, "assistant", "b"), (2, -1, "assistant", "a"), (2, 5, "assistant", "b"), (None, 0, "user", "?")]
    rows += [(3, i, "assistant" if i % 3 else "</turn>", f"turn {i}") for i in range(200)]
    table = spark.createDataFrame([(*r, 0, "x") for r in rows], "conv_id long, turn int, role string, text string, block int, tokens string")
    template = chats.Template(pieces)
    for row_tokens in (50, 1 << 20):
        formatted = chats.format_chats(table.repartition(5), pieces, row_tokens=row_tokens)
        parts = sorted(formatted.collect(), key=lambda r: [(x is not None, x) for x in (r["conv_id"], r["block"], r["part"])])
        for conv_id in (None, 1, 2, 3):
            own = sorted((r for r in rows if r[0] == conv_id), key=lambda r: (r[1] is not None, r[1], r[2] or "", r[3] or ""))
            read, learned = [], []
            for part in (p for p in parts if p["conv_id"] == conv_id):
                ids, loss = np.array(part["tokens"]), np.array(part["loss"])
                assert len(ids) == len(loss) and not loss[ids >= len(pieces)].any()
                read += template.read(ids)
                learned += template.learned(ids, loss)
            assert read == [(r[2] or "", r[3] or "") for r in own]
            assert learned == [r[3] for r in own if r[2] == "assistant" and r[3]]
        assert sum(p["conv_id"] == 1 for p in parts) == (1 if row_tokens > 50 else len({p["part"] for p in parts if p["conv_id"] == 1}))
        assert sum(p["conv_id"] == 3 for p in parts) >= 4
        digests = {r["conv_id"]: r for r in chats.chat_digests(formatted, pieces).collect()}
        assert len(digests) == 4 and digests[3]["n_turns"] == 200 and digests[2]["loss_chars"] == 3
        assert digests[1]["formatted_chars"] == sum(len(chats.escape(x)) for r in rows[:12] for x in r[2:]) + 12 * 19
    assert chats.format_chats(table.limit(0), pieces).count() == 0
