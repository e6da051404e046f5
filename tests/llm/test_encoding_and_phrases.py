"""Corpus-wide BPE, fill-in-the-middle texts and phrase mining against plain versions of the same rules."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken

from canteencast.llm import byte_pairs, infilling, phrases

# Made-up texts: white space of several kinds, several scripts, markers, contractions, nothing at all.
ODD_TEXTS = [None, "", " ", "\n\n", "one", "a  b   c \t d\n", "it's  we'll 12345 £5.00!?", "Straße élan 日本語 　 x", "x <P> y\nz\n",
             "<|endoftext|> end", "line one\nline two\nline three", "\r\n a\r\n\r\nb", "'s 't  're", "q" * 5000, "\x1c a\x85b  c"]


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(4)
    words = ["Alpha", "beta,", "gamma", "delta.", "the", "the", "of", "it's", "New", "york\n"]
    texts = ODD_TEXTS + [" ".join(rng.choices(words, k=rng.choice([3, 40, 400]))) for _ in range(40)] + ["same text\nhere"] * 5
    rows = [(i, t, rng.choice(["en", "de", None]), i, "x") for i, t in enumerate(texts)] + [(None, "no key\nhere", "en", 0, "x"), (3, "a key twice", "en", 0, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, block int, n string").repartition(4)


@pytest.mark.parametrize("block_bytes", [50, 1 << 20])
def test_ids_equal_those_of_whole_texts(docs, monkeypatch, block_bytes):
    monkeypatch.setattr(byte_pairs, "BLOCK_BYTES", block_bytes)
    ranks = byte_pairs.default_ranks()
    plain = tiktoken.Encoding("plain", pat_str=byte_pairs.PATTERN, mergeable_ranks=byte_pairs.read_ranks(ranks), special_tokens={})
    found = byte_pairs.decode_ids(byte_pairs.encode_corpus(docs, ranks), ranks).collect()
    expected = Counter((r.doc_id, tuple(plain.encode_ordinary(r.text or "")), (r.text or "").encode()) for r in docs.collect())
    assert Counter((r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist()), bytes(r.decoded)) for r in found) == expected
    assert byte_pairs.encode_corpus(docs.where("false"), ranks).count() == 0


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def infill(doc_id, text, seed, rate, spm_rate):
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    drawn = digest(f"{seed}:{'' if doc_id is None else doc_id}")
    a, b, chance, order = (int(drawn[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or chance % 100 >= rate or re.search("<[PSM]>", text):
        return len(lines), "plain", None, None, text
    low, high = sorted((a % (len(lines) + 1), b % (len(lines) + 1)))
    prefix, middle, suffix = "".join(lines[:low]), "".join(lines[low:high]), "".join(lines[high:])
    if order % 100 < spm_rate:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("rate, spm_rate, piece_bytes", [(100, 50, 7), (100, 50, 1 << 18), (60, 0, 100), (0, 50, 100)])
def test_infilling_rearranges_and_restores(docs, rate, spm_rate, piece_bytes):
    found = infilling.fill_in_middle(docs, 7, rate, spm_rate, keep_output=True, piece_bytes=piece_bytes).collect()
    expected = Counter()
    for r in docs.collect():
        about = infill(r.doc_id, r.text or "", 7, rate, spm_rate)
        expected[(r.doc_id, *about[:4], digest(about[4]), digest(r.text or ""), about[4])] += 1
    assert Counter(map(tuple, found)) == expected
    assert infilling.fill_in_middle(docs.where("false")).count() == 0


def mine(rows, min_count, longest, top):
    """The same phrases from plain counters over all texts."""
    counts, total, out = defaultdict(Counter), Counter(), []
    for lang, text in rows:
        lang, text = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0A-\x0D]", text):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts[lang].update(tuple(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    for lang, of in counts.items():
        frequent = {p: a for p, a in of.items() if len(p) > 1 and a >= min_count}
        covered = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                   if p[i:j] != p and a >= frequent[p[i:j]]}
        ranked = []
        for p, a in frequent.items():
            if p not in covered:
                score, k = min((1000 * a * total[lang] // (of[p[:k]] * of[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), of[p[:k]], of[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, total[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("min_count, longest, top, block_bytes", [(3, 5, 2000, 500), (3, 4, 7, 1 << 20), (10, 2, 50, 1 << 20)])
def test_phrases_match_plain_counts(docs, monkeypatch, min_count, longest, top, block_bytes):
    monkeypatch.setattr(phrases, "BLOCK_BYTES", block_bytes)
    found = phrases.find_phrases(docs, min_count, longest, top).collect()
    assert sorted(map(tuple, found)) == mine([(r.lang, r.text) for r in docs.collect()], min_count, longest, top)


def test_phrases_with_equal_fingerprints_are_told_apart(docs, monkeypatch):
    monkeypatch.setattr(phrases, "mix", lambda values: values % np.uint64(7) << np.uint64(61))
    found = phrases.find_phrases(docs, 5).collect()
    assert sorted(map(tuple, found)) == mine([(r.lang, r.text) for r in docs.collect()], 5, 5, 2000)


def test_phrases_of_no_texts(docs):
    assert phrases.find_phrases(docs.where("false")).count() == 0
    assert phrases.find_phrases(docs.where("text is null")).count() == 0
