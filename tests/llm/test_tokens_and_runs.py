"""Packing, alignment of tokens and periodic runs against plain versions.

All texts here are made up for the tests.
"""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tripforge.llm import packing, periodic_runs, token_alignment
from tripforge.llm.queries import piece_model, tokenizer_json
from tripforge.llm.token_ids import byte_tokens

WORD = re.compile("[^\x20\x09-\x0d]+")
ODD = [None, "", " ", "a", "<|endoftext|>", "x ▁ y", "\0\r\n\t ", "日本語 für 🎉🎉 naïve", "a" * 3000, " \n" * 900, "</s><s> <0x41>", "é     end"]


def texts(seed: int, rows: int) -> list[tuple[int | None, str | None]]:
    rng = random.Random(seed)
    words = ["the", "Straße", "running", "run", "l'été", "1234", "...", "don't", "中文", "antidisestablishment", "\n"]
    made = [" ".join(rng.choices(words, k=rng.choice([1, 3, 30, 700]))) for _ in range(rows)]
    made += made[: rows // 2]
    return [(None, "no id"), (7, "same id"), (7, "same id twice")] + [(100 + i, t) for i, t in enumerate(ODD + made)]


def documents(spark, rows):
    """Rows with more columns, named like those the operators use inside."""
    return spark.createDataFrame([(i, t, 1, "x", 2) for i, t in rows], "doc_id long, text string, id int, pieces string, chunk int").repartition(3)


@pytest.mark.parametrize("special", [True, False])
def test_token_ids_equal_the_other_library(special):
    plain = Tokenizer.from_str(tokenizer_json())
    plain.encode_special_tokens = not special
    signs = [chr(c) for c in range(0, 0x30000, 7) if not 0xD800 <= c < 0xE000]
    made = [t or "" for _, t in texts(1, 60)] + [f"a{''.join(signs[i : i + 50])} {' '.join(signs[i : i + 50])}" for i in range(0, len(signs), 50)] + [" " * 2_000_000 + "x"]
    for t in made:
        assert byte_tokens(tokenizer_json(), special).ids(t).tolist() == plain.encode(t, add_special_tokens=False).ids


@pytest.mark.parametrize("capacity", [1024, 100, 1])
def test_packed_sequences_hold_every_token_once(spark, capacity):
    rows = texts(2, 80 if capacity > 1 else 2)
    docs = documents(spark, rows)
    plain = Tokenizer.from_str(tokenizer_json())
    want = sorted((-1 if i is None else i, plain.encode(t or "", add_special_tokens=False).ids + [0]) for i, t in rows)
    parts, padding, total, numbers = defaultdict(list), 0, 0, set()
    for s in packing.pack_documents(docs, tokenizer_json(), capacity).collect():
        ids = np.frombuffer(s["ids"], "<u4").tolist()
        assert 0 < len(ids) <= capacity and s["sequence_id"] not in numbers
        numbers.add(s["sequence_id"])
        at = 0
        for p in s["pieces"]:
            assert p["offset"] == at and p["length"] > 0
            at += p["length"]
            parts[-1 if p["doc_id"] is None else p["doc_id"], p["doc_tokens"]].append((p["start"], ids[p["offset"] : at]))
        assert at == len(ids)
        total += len(ids)
        padding += 0 if len(ids) & (len(ids) - 1) == 0 else capacity - len(ids)
    got = []
    for (doc_id, n), held in parts.items():
        held.sort()
        ids = [x for _, part in held for x in part]
        assert [start for start, _ in held] == np.cumsum([0, *(len(part) for _, part in held)])[:-1].tolist() and len(ids) == n
        got.append((doc_id, ids))
    assert sorted(got) == want
    assert padding <= 0.02 * total


def test_no_documents_no_sequences(spark):
    assert packing.pack_documents(documents(spark, texts(2, 1)).limit(0), tokenizer_json()).count() == 0


def plain_alignment(rows):
    """Per text the overlapping pairs of tokens, found by comparing all with
    all, and the groups between common ends."""
    a_of, b_of = Tokenizer.from_str(tokenizer_json()), SentencePieceProcessor(model_proto=piece_model())
    a_of.encode_special_tokens = True
    bytes_of = byte_tokens(tokenizer_json(), False).bytes_of
    links, groups = [], []
    for _, text in rows:
        a = [(i, bytes_of[i]) for i in a_of.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, bytes([int(b_of.id_to_piece(i)[3:5], 16)]) if b_of.is_byte(i) else b_of.id_to_piece(i).replace("▁", " ").encode()) for i in b_of.encode(text or "")]
        links.append([])
        groups.append("")
        if not text or b"".join(t for _, t in b) != b" " + text.encode():
            continue
        a_end, b_end = (np.cumsum([len(t) for _, t in side]) for side in (a, b))
        a_start, b_start = ([0, *end[:-1]] for end in (a_end, b_end))
        overlap = np.less.outer(a_start, b_end) & np.greater.outer(a_end, b_start)
        links[-1] = [(a[i][0], b[j][0]) for i, j in np.argwhere(overlap)]
        written = []
        for side, end, other in ((a, a_end.tolist(), {*b_end.tolist()}), (b, b_end.tolist(), {*a_end.tolist()})):
            written.append("".join(f"{i}{';' if e in other else ','}" for (i, _), e in zip(side, end, strict=True)).split(";")[:-1])
        groups[-1] = ";".join(map("|".join, zip(*written, strict=True)))
    return links, groups


def test_aligned_tokens_equal_brute_force(spark):
    rows = texts(3, 40)
    links, groups = plain_alignment(rows)
    count = Counter(x for held in links for x in held)
    most: dict[int, int] = defaultdict(int)
    for (_, b), n in count.items():
        most[b] = max(most[b], n)
    want = []
    for (i, _), held, group in zip(rows, links, groups, strict=True):
        sides = [g.split("|") for g in group.split(";")] if group else []
        n_a, n_b = (sum(len(side[k].split(",")) for side in sides) for k in (0, 1))
        want.append((i or -1, n_a, n_b, len(sides), len(held), sum(count[x] == most[x[1]] for x in held), sum(count[x] for x in held), group))
    docs = documents(spark, rows)
    got = token_alignment.by_document(docs, token_alignment.align_texts(docs, tokenizer_json(), piece_model())).collect()
    assert sorted((r["doc_id"] or -1, *(r[m] for m in token_alignment.MEASURES), r["groups"]) for r in got) == sorted(want)


def test_nothing_to_align(spark):
    docs = documents(spark, [(1, None), (2, "")])
    got = token_alignment.by_document(docs, token_alignment.align_texts(docs, tokenizer_json(), piece_model())).collect()
    assert [(r["n_a"], r["count_sum"], r["groups"]) for r in got] == [(0, 0, "")] * 2


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i < len(words) - q:
            e = i
            while e < len(words) - q and words[e] == words[e + q]:
                e += 1
            length = e - i + q
            if length >= max(6, 4 * q):
                found.setdefault((i, length), q)
            i = e + 1
    return sorted((i, n, q) for (i, n), q in found.items())


def test_runs_equal_brute_force(spark):
    rng, rows = random.Random(5), [(-5, None), (-4, ""), (-3, " \n"), (-2, "a " * 5), (-1, "a " * 6), (None, "b " * 9)]
    for i in range(400):
        words: list[str] = []
        for _ in range(rng.randint(1, 5)):
            unit = [rng.choice("ab" if rng.random() < 0.6 else "abcdefgh") for _ in range(rng.choice([1, 2, 3, 5, 8, 9, 17]))]
            part = unit * rng.randint(1, 7)
            words += part[: len(part) - rng.randint(0, len(unit) - 1)]
        rows.append((i // 2, rng.choice([" ", "\n", "\t "]).join(words)))
    want = []
    for i, t in rows:
        words = WORD.findall(t or "")
        runs = plain_runs(words)
        gone = {k for s, n, q in runs for k in range(s + q, s + n)}
        want.append((i if i is not None else -9, len(words), runs, " ".join(w for k, w in enumerate(words) if k not in gone)))
    got = periodic_runs.collapse_runs(documents(spark, rows)).collect()
    assert sorted((r["doc_id"] if r["doc_id"] is not None else -9, r["n_words"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in got) == sorted(want)
    assert sum(len(w[2]) for w in want) > 300
    assert periodic_runs.collapse_runs(documents(spark, rows).limit(0)).count() == 0


def test_long_periodic_text():
    words = periodic_runs.split_words(pa.array(["x " + " ".join(map(str, range(70_000))) + " y z" * 2, " ".join(map(str, range(50_000))) + (" " + " ".join(map(str, range(50_000)))) * 3]))
    start, size, period = periodic_runs.find_runs(words, 4, 6)
    assert (start.tolist(), size.tolist(), period.tolist()) == ([70_005], [200_000], [50_000])
