"""Plain-Python versions of the corpus operators, for a few hundred rows."""

import hashlib
import re
from collections import Counter, defaultdict


def blank_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def components(keys, links):
    """Smallest key that links lead to, for each key."""
    root = {k: k for k in keys}

    def find(k):
        while root[k] != k:
            root[k] = root[root[k]]
            k = root[k]
        return k

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {k: find(k) for k in keys}


def repeats(docs, window):
    """doc_id -> words, removed words, hash of the rest."""
    first = {}
    words = {k: blank_words(t) for k, t in docs}
    for key in sorted(words):
        for i in range(len(words[key]) - window + 1):
            first.setdefault(tuple(words[key][i : i + window]), key)
    out = {}
    for key, own in words.items():
        gone = set()
        for i in range(len(own) - window + 1):
            if first[tuple(own[i : i + window])] < key:
                gone.update(range(i, i + window))
        kept = " ".join(w for i, w in enumerate(own) if i not in gone)
        out[key] = (len(own), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    return out


def shingles(text, size):
    words = blank_words(lower(text))
    if 0 < len(words) < size:
        return {tuple(words)}
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}


def jaccard(docs, size, percent):
    """doc_id -> set size, linked documents, component."""
    sets = {k: shingles(t, size) for k, t in docs}
    holders = defaultdict(list)
    for k, s in sets.items():
        for g in s:
            holders[g].append(k)
    common = Counter()
    for keys in holders.values():
        for i, a in enumerate(keys):
            for b in keys[:i]:
                common[a, b] += 1
    links = [(a, b) for (a, b), n in common.items() if 100 * n >= percent * (len(sets[a]) + len(sets[b]) - n)]
    count = Counter(x for pair in links for x in pair)
    group = components(sets, links)
    return {k: (len(s), count[k], group[k]) for k, s in sets.items()}
