"""Plain versions of the text operators, written from their definitions for comparison."""

import hashlib
import re
from collections import Counter, defaultdict

UPPER = {c: c + 32 for c in range(65, 91)}


def shingle_set(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(UPPER))
    if not words:
        return set()
    size = min(size, len(words))
    return {tuple(words[k : k + size]) for k in range(len(words) - size + 1)}


def near_duplicates(rows, size, percent):
    """``{doc_id: (set size, component)}`` by comparing all pairs that share a shingle."""
    sets = {i: shingle_set(t, size) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    holders, shared = defaultdict(list), Counter()
    for i in sorted(sets):
        for s in sets[i]:
            shared.update((j, i) for j in holders[s])
            holders[s].append(i)
    for (a, b), both in shared.items():
        if 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
            a, b = sorted((find(a), find(b)))
            root[b] = a
    return {i: (len(s), find(i)) for i, s in sets.items()}


def benchmark_hits(text, items, window=10):
    """``(words, hit words, sorted ids)``."""
    words_of = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(UPPER))
    words, hit, ids = words_of(text), set(), set()
    for name, item in items:
        own = words_of(item)
        size = min(window, len(own))
        windows = {tuple(own[k : k + size]) for k in range(len(own) - size + 1)} if own else set()
        for k in range(len(words) - size + 1) if own else ():
            if tuple(words[k : k + size]) in windows:
                hit |= set(range(k, k + size))
                ids |= set() if name is None else {str(name)}
    return len(words), len(hit), sorted(ids)


def base_secrets(text):
    """``(kind, start, end)`` of credentials, by regular expressions."""
    assign = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    text = text or ""
    found = [(m.start(), 0, m.end()) for m in re.finditer(assign, text, re.I | re.A) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(("assign", "access", "hex")[k], a, b) for a, k, b in sorted(found)]


def base_counts(text):
    """Words, their characters, symbols, repeated lines, words in repeated windows."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
    counts = Counter(windows)
    repeated = {k + j for k, w in enumerate(windows) if counts[w] > 1 for j in range(3)}
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated),
    )


def host_and_path(url):
    _, sign, rest = (url or "").partition("://")
    rest = re.split(r"[?#]", rest, maxsplit=1)[0] if sign else ""
    host, slash, path = rest.partition("/")
    return host.translate(UPPER), slash + path


def sha256(values):
    return hashlib.sha256(",".join(values).encode()).hexdigest()
