"""Plain single-process versions of the corpus operators, to compare them with."""

from __future__ import annotations

import hashlib
import math
import re
import string
import zlib
from collections import Counter, defaultdict

import numpy as np

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def order(doc_id):
    """Null ids are the smallest."""
    return (doc_id is not None, doc_id or 0)


def removed(docs: list[tuple[int | None, str | None]], window: int = 50) -> list[tuple]:
    """Id, words, removed words and the digest of the rest, for every document."""
    first: dict[tuple, tuple] = {}
    split = [(i, WORD.findall(t or "")) for i, t in docs]
    for doc_id, words in split:
        for k in range(len(words) - window + 1):
            w = tuple(words[k : k + window])
            first[w] = min(first.get(w, order(doc_id)), order(doc_id))
    out = []
    for doc_id, words in split:
        gone = [False] * len(words)
        for k in range(len(words) - window + 1):
            if first[tuple(words[k : k + window])] < order(doc_id):
                gone[k : k + window] = [True] * window
        left = " ".join(w for w, g in zip(words, gone, strict=True) if not g)
        out.append((doc_id, len(words), sum(gone), hashlib.sha256(left.encode()).hexdigest()))
    return out


def near_classes(docs: list[tuple[int | None, str | None]], threshold: float = 0.8) -> list[tuple]:
    """Id, class and number of links, for every document."""

    def grams(text: str | None) -> frozenset:
        words = WORD.findall(text or "")
        return frozenset(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))

    sets = [grams(t) for _, t in docs]
    holders = defaultdict(list)
    for i, s in enumerate(sets):
        for g in s:
            holders[g].append(i)
    parent, links = list(range(len(docs))), [0] * len(docs)

    def root(i: int) -> int:
        while parent[i] != i:
            i = parent[i]
        return i

    for i, s in enumerate(sets):
        for j, common in Counter(j for g in s for j in holders[g] if j != i).items():
            if 10 * common >= round(10 * threshold) * (len(s) + len(sets[j]) - common):
                links[i] += 1
                parent[root(i)] = root(j)
    smallest: dict[int, tuple] = {}
    for i, (doc_id, _) in enumerate(docs):
        smallest[root(i)] = min(smallest.get(root(i), order(doc_id)), order(doc_id))
    return [(doc_id, smallest[root(i)][1] if smallest[root(i)][0] else None, links[i]) for i, (doc_id, _) in enumerate(docs)]


def exact_groups(docs: list[tuple[int | None, str | None]]) -> list[tuple]:
    """Id, id that stays, group size and whether the document may stay."""
    groups = defaultdict(list)
    for doc_id, text in docs:
        groups[(text or "").translate(LOWER)].append(doc_id)
    out = []
    for doc_id, text in docs:
        ids = groups[(text or "").translate(LOWER)]
        keep = max(ids, key=order)
        out.append((doc_id, keep, len(ids)))
    return out


def quality_counts(text: str | None) -> tuple[int, ...]:
    """Words, their characters, symbols, repeated lines and words in repeated phrases."""
    text = text or ""
    words = WORD.findall(text)
    lines = Counter(line for line in text.split("\n") if WORD.search(line))
    phrases = defaultdict(list)
    for i in range(len(words) - 4):
        phrases[tuple(words[i : i + 5])].append(i)
    repeated = {i + k for places in phrases.values() if len(places) > 1 for i in places for k in range(5)}
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, sum(n - 1 for n in lines.values()), len(repeated)


def token_ids(tokenizer_path: str, texts: list[str | None], end_id: int) -> list[np.ndarray]:
    """Each whole text's ids with the end id."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.encode_special_tokens = True
    found = tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)
    return [np.array([*e.ids, end_id], "<u4") for e in found]


def crc32(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4").tobytes())


def bm25(docs: list[list[int]], seed: int) -> list[float]:
    """The score of every document for all distinct ids of the seed."""
    holders = Counter(t for d in docs for t in set(d))
    mean = sum(map(len, docs)) / len(docs)
    scores = []
    for doc in docs:
        counts = Counter(doc)
        parts = [
            math.log(1 + (len(docs) - holders[t] + 0.5) / (holders[t] + 0.5)) * counts[t] * 2.2 / (counts[t] + 1.2 * (0.25 + 0.75 * len(doc) / mean))
            for t in set(docs[seed])
        ]
        scores.append(sum(parts))
    return scores


def best_documents(rows: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    """(item, rank, document, score) by scoring every document for every item."""
    def terms(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))

    held = [(i, Counter(terms(t))) for i, t in rows]
    df = Counter(t for _, c in held for t in c)
    documents, total = sum(1 for _, c in held if c), sum(c.total() for _, c in held)
    found = []
    for item, text in items:
        scored = []
        for i, counts in held:
            m = 75 + 25 * counts.total() * documents // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * df[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 12 * m)) for t in terms(text) if t in counts)
            scored += [(-score, i is None, i or 0, i)] if score > 0 else []
        found += [(item, rank, i, -s) for rank, (s, _, _, i) in enumerate(sorted(scored, key=lambda r: r[:3])[:k], 1)]
    return found


def secrets(text: str | None) -> list[tuple]:
    """(kind, start, end) of the three basic kinds of secrets, by start."""
    found = []
    for place, (kind, pattern, group, least) in enumerate([
        ("assign", r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
        ("access", r"AKIA[A-Z0-9]+", 0, 20),
        ("hex", r"[0-9a-f]+", 0, 24),
    ]):
        found += [(m.start(), place, kind, m.end()) for m in re.finditer(pattern, text or "") if len(m[group]) >= least]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]
