"""The text operators against plain versions of the same rules.

All texts here are made up for the tests, names and numbers included.
"""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest

import corpus_pipeline
from tripforge.llm import bpe, decontam, pii, repeated_phrases, shingle_join, toxicity

WORD = re.compile("[^\x20\x09-\x0d]+")
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def documents(spark, rows):
    """Rows with more columns, whose names the operators use inside."""
    return spark.createDataFrame([(i, t, 1, "x", "y") for i, t in rows], "doc_id long, text string, id int, node string, start string")


def copies(seed: int, vocabulary: int, rows: int) -> list[tuple[int, str | None]]:
    """Texts built from a few common ones by changing some words."""
    rng = random.Random(seed)
    base = [[f"w{rng.randint(0, vocabulary)}" for _ in range(rng.choice([5, 9, 12, 40, 80, 130]))] for _ in range(10)]
    out: list[tuple[int, str | None]] = [(9000, None), (9001, ""), (9002, "a b"), (9003, "A  B"), (9004, " \n"), (9005, "a " * 3000)]
    for i in range(rows):
        words = list(rng.choice(base))
        for _ in range(rng.choice([0, 0, 1, 2, 4])):
            at = rng.randrange(len(words))
            words[at : at + rng.randint(0, 1)] = rng.choice([["x"], [f"u{rng.randint(0, 99)}é"], []])
        if rng.random() < 0.3:
            words += rng.choice(base)
        out.append((i * 3, rng.choice([" ", "\n", " \t"]).join(words or ["x"])))
    return out


def test_personal_data_spans(spark):
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def valid(kind: str, value: str) -> bool:
        digits = re.sub("[^0-9]", "", value)
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return {
            "email": True,
            "ip": kind != "ip" or all(int(p) <= 255 for p in value.split(".")),
            "card": 14 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0,
            "phone": 10 <= len(digits) <= 15,
        }[kind]

    rng = random.Random(5)
    bits = ["@", "a", "b.co", ".", "1", "12", "255", "256", "-", " ", "+1", "(555)", "_", "4539578763621486", "4539 5787 6362 1486", "\n", "é", "😀", "x@y.z", "10.0.0.1", "+49 30 1234567"]
    rows = [(i, "".join(rng.choice(bits) for _ in range(rng.randint(0, 25)))) for i in range(3000)] + [(9000, None), (9001, "1" * 50000)]
    got = dict(pii.find_entities(documents(spark, rows)).selectExpr("id", pii.joined("base")).collect())
    for i, t in rows:
        found = sorted((m.start(), k, kind, m.end()) for k, kind in enumerate(patterns) for m in re.finditer(patterns[kind], t or "") if valid(kind, m[0]))
        assert got[i] == ",".join(f"{kind}:{a}:{b}" for a, _, kind, b in found), t


def test_revealing_words_are_removed(spark):
    rows = [(i, f"n{'abcdefgh'[i]}x writes from Quillfort to ann@example.org every {'abcdefgh'[i] * 5} day") for i in range(6)] + [(i, "a plain text about every other day") for i in range(10, 60)]
    got = dict(pii.sanitise(documents(spark, rows)).select("doc_id", "text").collect())
    assert "Quillfort" not in got[0] and "[email]" in got[0]
    assert got[10] == rows[6][1]


def test_short_words_and_words_at_the_edges_are_weighed(spark):
    rows = [(i, f"Wu {c * 5} asks Li {c * 4} at q@example.org or {c * 6} Ostrander") for i, c in enumerate("abcdef")] + [(i, "a plain text or two at every other day") for i in range(10, 60)]
    got = dict(pii.sanitise(documents(spark, rows)).select("doc_id", "text").collect())
    assert not {"Wu", "Li", "Ostrander"} & set(got[0].split()) and {"at", "or", "[email]"} <= set(got[0].split())
    assert got[10] == rows[6][1]


def test_bpe_equals_the_tokenizers_library(spark):
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        spec = f.read()
    library = Tokenizer.from_str(spec)
    rng = random.Random(1)
    bits = [" ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "　", "a", "the", "ing", "'s", "é", "ß", "1", "²", "!", "...", "😀", "中文", "<|endoftext|>", "<|endoftext", "\x00", "aaaa"]
    rows = [(i, "".join(rng.choice(bits) for _ in range(rng.randint(0, 14)))) for i in range(4000)] + [(9000, None), (9001, "ab " * 40000)]
    coded = bpe.encode_documents(documents(spark, rows), spec, with_decoded=True)
    got = {r["doc_id"]: r for r in coded.collect()}
    for i, t in rows:
        ids = library.encode(t or "", add_special_tokens=False).ids
        assert got[i]["ids"] == b"".join(x.to_bytes(4, "little") for x in ids), t
        assert got[i]["decoded"] == library.decode(ids, skip_special_tokens=False)
    assert {r["doc_id"]: r["text"] for r in bpe.decode_documents(coded, spec).collect()} == {i: t or "" for i, t in rows}


def half_similar(seed: int, rows: int) -> list[tuple[int, str | None]]:
    """Versions of one text that share most shingles, yet are often not linked."""
    rng = random.Random(seed)
    base = [f"w{rng.randint(0, 900)}" for _ in range(120)]
    out: list[tuple[int, str | None]] = []
    for i in range(rows):
        words = list(base)
        for _ in range(rng.choice([1, 2, 4, 6, 8])):
            words[rng.randrange(len(words))] = f"x{rng.randint(0, 40)}"
        out.append((i, " ".join(words)))
    return out


@pytest.mark.parametrize("percent", [80, 85])
def test_similar_sets_share_keys(percent):
    rng = np.random.default_rng(2)
    for n in [*range(1, 30), 60, 200]:
        for _ in range(60):
            # Two sets that are just similar enough, as one differs from the
            # other by shingles left out and shingles added.
            base = rng.integers(0, 2**63, n).astype(np.uint64)
            out = rng.integers(0, shingle_join.spare(n, percent) + 1)
            new = max(100 * (n - out) // percent - n, 0)
            x, y = np.sort(base), np.sort(np.concatenate([base[out:], rng.integers(0, 2**63, new).astype(np.uint64)]))
            early = [set(s[: shingle_join.spare(len(s), percent) + 1].tolist()) for s in (x, y)]
            assert early[0] & early[1]
            least = shingle_join.least_shared(-(-percent * n // 100))
            longer = [set(s[: shingle_join.spare(len(s), percent) + shingle_join.least_shared(len(s))].tolist()) for s in (x, y)]
            assert len(longer[0] & longer[1]) >= least
            if (out or new) and not all(shingle_join.runs_are_not_enough(len(s), percent) for s in (x, y)):
                assert set(shingle_join.run_keys(x, percent).tolist()) & set(shingle_join.run_keys(y, percent).tolist())


@pytest.mark.parametrize(
    ("rows", "frequent", "size", "percent"),
    [(copies(60, 60, 500), 1, 4, 85), (copies(3000, 3000, 500), 16, 4, 85), (half_similar(5, 250), 16, 4, 85), (copies(60, 60, 500), 1, 5, 80), (half_similar(5, 250), 16, 5, 80)],
)
def test_shingle_classes(spark, rows, frequent, size, percent):
    sets = {}
    for i, t in rows:
        w = WORD.findall((t or "").translate(FOLD))
        sets[i] = {tuple(w[j : j + size]) for j in range(max(len(w) - size + 1, min(len(w), 1)))}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common) and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    got = {r[0]: (r[1], r[2]) for r in shingle_join.link_documents(documents(spark, rows), size=size, percent=percent, frequent=frequent).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}


def test_pairs_grow_with_the_versions_of_a_text(spark, monkeypatch):
    compared = []
    compare = shingle_join.compare

    def counted(pairs, sets):
        compared.append(pairs.count())
        return compare(pairs, sets)

    monkeypatch.setattr(shingle_join, "compare", counted)
    rows = half_similar(5, 600)
    shingle_join.link_documents(documents(spark, rows)).count()
    # Comparisons with one set per key come first; of the 179,700 pairs of
    # versions, few are left to compare after them.
    assert compared[-1] < 2 * len(rows), compared


def test_one_of_two_near_copies_stays(spark):
    words = [f"w{i}" for i in range(104)]
    rows = [(1, words), (2, words[:94] + [f"x{i}" for i in range(10)]), (3, words[:90] + [f"y{i}" for i in range(14)])]
    docs = spark.createDataFrame([(i, " ".join(w), "en", "s", 0) for i, w in rows], "doc_id long, text string, lang string, source string, n_chars long")
    # 90 of 110 shingles in common, then 86 of 114.
    assert {r["doc_id"] for r in corpus_pipeline.keep_one_copy(spark, docs, "").collect()} == {1, 3}


def test_repeated_windows_are_removed(spark):
    rows, size = copies(2, 300, 300), 50
    words = {i: WORD.findall(t or "") for i, t in rows}
    first: dict[tuple, int] = {}
    for i in sorted(words):
        for j in range(len(words[i]) - size + 1):
            first.setdefault(tuple(words[i][j : j + size]), i)
    got = {r["doc_id"]: tuple(r)[1:] for r in repeated_phrases.remove_repeated(documents(spark, rows)).collect()}
    for i, w in words.items():
        gone = {k for j in range(len(w) - size + 1) if first[tuple(w[j : j + size])] < i for k in range(j, j + size)}
        assert got[i] == (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))


def test_benchmark_passages(spark):
    rng = random.Random(3)
    items = [(i, " ".join(f"q{rng.randint(0, 5000)}" for _ in range(rng.randint(12, 60)))) for i in range(30)] + [(90, None), (91, ""), (92, "two words")]
    noise = [" ".join(f"n{rng.randint(0, 900)}" for _ in range(rng.randint(0, 300))) for _ in range(120)]
    rows = [(i, f"{n} {items[i][1].upper()} {n}" if i < 30 else n) for i, n in enumerate(noise)] + [(9000, None), (9001, f"{noise[0]} two words")]
    changed = items[0][1].split()
    changed[5] = "other"
    rows.append((9002, " ".join(changed)))
    got = {(r["doc_id"], r["item_id"]) for r in decontam.find_passages(documents(spark, rows), spark.createDataFrame(items, "item_id long, text string"), threshold=0.6).collect()}
    assert got == {(i, i) for i in range(30)} | {(9001, 92), (9002, 0)}


def test_toxicity_on_held_out_rows(spark, data_root):
    from tripforge.llm.queries import toxicity_scores

    found = toxicity_scores(spark, f"{data_root}/sf0.1").where("held_out").join(spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").where("toxic is not null"), "doc_id")
    hit = {(r["toxic"], r["predicted"]): r["count"] for r in found.groupBy("toxic", "predicted").count().collect()}
    assert hit[1, 1] / (hit[1, 1] + hit.get((1, 0), 0)) > 0.8
    assert hit.get((0, 1), 0) / hit[0, 0] < 0.01


def test_negation_and_reported_speech_lower_a_clause():
    lexicon = toxicity.Lexicon({"idiot$": 3.0})
    plain, negated, reported = (toxicity.document_features(t, lexicon)[0] for t in ("you are an idiot", "you are not an idiot", "someone said you are an idiot"))
    assert plain > negated > 0 and plain > reported > 0
    assert toxicity.document_features(None, lexicon) == [0.0] * toxicity.FEATURES


def test_empty_tables(spark):
    docs, items = documents(spark, [(1, "a")]).limit(0), spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert shingle_join.link_documents(docs).count() == 0
    assert repeated_phrases.remove_repeated(docs).count() == 0
    assert decontam.find_passages(documents(spark, [(1, "a")]), items).count() == 0
    assert pii.find_private(docs).count() == 0
    assert toxicity.score(docs, toxicity.train(docs, labels)).count() == 0


def test_private_data_stage_keeps_every_row(spark):
    rows = [(None, "mail ann@example.org now", "en"), (1, "call +49 30 1234567 89", "de"), (1, "another text", None), (2, None, "fr"), (None, None, None)]
    docs = spark.createDataFrame([(i, t, lang, "s", 5, 1) for i, t, lang in rows], "doc_id long, text string, lang string, source string, n_chars long, id int")
    got = corpus_pipeline.remove_private(spark, docs, "")
    assert got.columns == list(corpus_pipeline.COLUMNS)
    want = [(None, "mail [email] now", "en", "s", 16), (1, "call [phone]", "de", "s", 12), (1, "another text", None, "s", 12), (2, "", "fr", "s", 0), (None, "", None, "s", 0)]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
    assert corpus_pipeline.remove_private(spark, docs.limit(0), "").count() == 0
