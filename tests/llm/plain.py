"""Plain versions of what the text operators return, to compare them with."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter, defaultdict

SEARCH = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
PLAIN = re.compile("[^\x20\x09-\x0d]+")


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def sha(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def contamination(docs, items):
    """(n_words, n_hit, n_items, digest, hit) per document text."""
    patterns = defaultdict(set)
    for item, text in items:
        w = SEARCH.findall(lower(text))
        for i in range(max(1, len(w) - 9) if w else 0):
            patterns[tuple(w[i : i + 10])].add(str(item))
    sizes = {len(p) for p in patterns}
    for text in docs:
        w = SEARCH.findall(lower(text))
        hit, found = set(), set()
        for n in sizes:
            for i in range(len(w) - n + 1):
                if (ids := patterns.get(tuple(w[i : i + n]))) is not None:
                    hit |= set(range(i, i + n))
                    found |= ids
        yield len(w), len(hit), len(found), sha(",".join(sorted(found))), bool(hit)


def license_places(text):
    """(n_words, n_base, first, last, labels) by trying every word."""
    w = SEARCH.findall(lower(text))
    phrases = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
    at = [(i, label) for p, label in phrases.items() for i in range(len(w)) if w[i : i + len(p.split())] == p.split()]
    starts = sorted(i for i, _ in at)
    return len(w), len(at), *(starts[:1] or [None]), *(starts[-1:] or [None]), ",".join(sorted({x for _, x in at}))


def quality_counts(text):
    """(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed)."""
    text = text or ""
    w = PLAIN.findall(text)
    windows = Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4))
    repeated = {i + k for i in range(len(w) - 4) if windows[tuple(w[i : i + 5])] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if PLAIN.search(x)]
    n = len(w)
    return (
        n,
        sum(map(len, w)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated),
        n < 10 or 100 * len(repeated) > 20 * n,
    )


def personal_spans(text):
    """(kind, start, end) of the always listed kinds, straight from their patterns."""
    text = text or ""

    def luhn(d):
        return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0

    digits = lambda s: re.sub("[^0-9]", "", s)
    out = [("email", m) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    ips = re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
    out += [("ip", m) for m in ips if all(int(p) <= 255 for p in m[0].split("."))]
    cards = re.finditer(r"[0-9]([\x20-]?[0-9])+", text)
    out += [("card", m) for m in cards if 12 <= len(digits(m[0])) <= 19 and luhn(digits(m[0]))]
    phones = re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
    out += [("phone", m) for m in phones if 9 <= len(digits(m[0])) <= 15]
    order = ["email", "ip", "card", "phone"]
    return [(k, m.start(), m.end()) for k, m in sorted(out, key=lambda x: (x[1].start(), order.index(x[0])))]


def without_repeats(docs):
    """{doc_id: (n_words, n_removed, digest)} after cutting 50-word windows that an earlier document has."""
    words = {i: PLAIN.findall(t or "") for i, t in docs}
    first = {}
    for i in sorted(words):
        w = words[i]
        for k in range(len(w) - 49):
            first.setdefault(tuple(w[k : k + 50]), i)
    out = {}
    for i, w in words.items():
        gone = {k + j for k in range(len(w) - 49) if first[tuple(w[k : k + 50])] < i for j in range(50)}
        out[i] = len(w), len(gone), sha(" ".join(x for k, x in enumerate(w) if k not in gone))
    return out


def linked_groups(docs, width=3, least=90):
    """{doc_id: (n_shingles, smallest linked id)} by comparing all pairs."""
    sets, root = {}, {}
    for i, t in docs:
        w = PLAIN.findall(lower(t))
        sets[i] = {tuple(w[k : k + width]) for k in range(max(1, len(w) - width + 1))} if w else set()
        root[i] = i

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for a in ids:
        for b in ids:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= least * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(sets[i]), find(i)) for i in ids}


def conversation_tree(rows):
    """{(conv_id, depth): values} of the prefix tree, from (conv_id, turn, role, text) without ties."""
    own = defaultdict(list)
    for c, turn, role, text in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        own[c].append((role or "", text or ""))
    rebuilt = {}
    for c, turns in own.items():
        opening = zlib.crc32(str(c).encode()) % 4
        rebuilt[c] = tuple(own.get(c - c % 20, [])[:opening] + turns[opening:])
    members = defaultdict(list)
    for c in sorted(rebuilt):
        for d in range(len(rebuilt[c]) + 1):
            members[rebuilt[c][:d]].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        words = len(PLAIN.findall(node[-1][1])) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (len(members[node]) - 1) * words
    return {
        (ids[0], len(node)): (
            members[node[:-1]][0] if node else None,
            len(ids),
            len(children[node]),
            leaves[node],
            saved[node],
            sha(",".join(str(c) for c in ids if rebuilt[c] == node)),
        )
        for node, ids in members.items()
    }


def token_alignment(texts, encode_a, encode_b):
    """(n_a, n_b, n_groups, n_links, n_best, count_sum, digest) per text, token by token.

    ``encode_a`` and ``encode_b`` return (id, bytes) for each token.
    """
    found = []
    for text in texts:
        a, b = encode_a(text or ""), encode_b(text or "")
        if not text or any(b"".join(x for _, x in side) != b" " + text.encode() for side in (a, b)):
            found.append(([], [], [], ""))
            continue
        spans = []
        for side in (a, b):
            at, out = 0, []
            for i, data in side:
                out.append((i, at, at + len(data)))
                at += len(data)
            spans.append(out)
        links, j = [], 0
        for i, start, end in spans[0]:
            while spans[1][j][2] <= start:
                j += 1
            k = j
            while k < len(spans[1]) and spans[1][k][1] < end:
                links.append((i, spans[1][k][0]))
                k += 1
        shared = sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]})
        groups = [
            "|".join(",".join(str(i) for i, s, e in side if start <= s and e <= end) for side in spans)
            for start, end in zip([0, *shared], shared)
        ]
        found.append((a, b, links, ";".join(groups)))
    counts = Counter(pair for *_, links, _ in found for pair in set(links))
    best = defaultdict(int)
    for (i, _), n in counts.items():
        best[i] = max(best[i], n)
    for a, b, links, groups in found:
        n_best = sum(counts[x] == best[x[0]] for x in links)
        n_groups = groups.count(";") + 1 if groups else 0
        yield len(a), len(b), n_groups, len(links), n_best, sum(counts[x] for x in links), sha(groups) if groups else ""
