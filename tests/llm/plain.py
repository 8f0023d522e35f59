"""The operators' results stated in plain Python, one text at a time."""

import hashlib
import math
import operator
import re
import zlib
from collections import Counter, defaultdict

WORD = re.compile(r"[^\x20\x09-\x0D]+")
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def line_counts(text):
    text = text or ""
    words = WORD.findall(text)
    seen, repeated = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            repeated += line in seen
            seen.add(line)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    count = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(3)}
    failed = len(words) < 50 or 100 * len(inside) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(inside), failed


def shingles(text, width):
    words = WORD.findall((text or "").translate(UPPER))
    if len(words) < width:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}


def similar(texts, width, percent):
    """{id: (set size, component id, links)} of {id: text}."""
    sets = {i: shingles(t, width) for i, t in texts.items()}
    having, root, links = defaultdict(list), {i: i for i in texts}, Counter()

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in sorted(sets):
        common = Counter(j for s in sets[i] for j in having[s])
        for j, n in common.items():
            if 100 * n >= percent * (len(sets[i]) + len(sets[j]) - n):
                links.update((i, j))
                a, b = sorted((find(i), find(j)))
                root[b] = a
        for s in sets[i]:
            having[s].append(i)
    return {i: (len(sets[i]), find(i), links[i]) for i in texts}


def _luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def personal_spans(text):
    """(start, kind, end) in order."""
    text, found = text or "", []
    kinds = (
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s, d: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s, d: all(int(p.lstrip("0")[:4] or 0) <= 255 for p in s.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda s, d: 12 <= len(d) <= 19 and _luhn(d)),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s, d: 9 <= len(d) <= 15),
    )
    for kind, (pattern, valid) in enumerate(kinds):
        for m in re.finditer(pattern, text):
            if valid(m[0], re.sub(r"[^0-9]", "", m[0])):
                found.append((m.start(), kind, m.end()))
    return sorted(found)


def overlap(text, items):
    """(words, hit words, ids of occurring items) for {item id: text}."""
    words_of = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(UPPER))
    words, hit, found = words_of(text), set(), set()
    places = defaultdict(list)
    for size in {min(13, len(words_of(t))) for t in items.values()} - {0}:
        for i in range(len(words) - size + 1):
            places[tuple(words[i : i + size])].append(i)
    for item, t in items.items():
        w = words_of(t)
        size = min(13, len(w))
        for i in range(len(w) - size + 1 if w else 0):
            for at in places.get(tuple(w[i : i + size]), ()):
                found.add(str(item))
                hit.update(range(at, at + size))
    return len(words), len(hit), sorted(found)


def digest(parts):
    return hashlib.sha256(",".join(parts).encode()).hexdigest()


def ids_checksum(ids):
    return zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))


def opening_tree(conversations):
    """Rows of the tree of openings of {conversation id: [(role, text), ...]}."""
    members = defaultdict(list)
    for c, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(c)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, some in members.items():
        words = len(WORD.findall(node[-1][1])) if node else 0
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(some) - 1) * words
    return {
        (min(some), len(node), min(members[node[:-1]]) if node else None, len(some), children[node], leaves[node], saved[node],
         digest(str(c) for c in sorted(some) if len(conversations[c]) == len(node)))
        for node, some in members.items()}


def hard_negatives(rows, is_anchor, scale=256):
    """Rows of hard negatives from [(id, label, vector)] without missing values."""
    scaled = [(i, label, [math.floor(scale * x) for x in vector]) for i, label, vector in rows]
    out = set()
    for anchor, label, vector in scaled:
        if not is_anchor(anchor):
            continue
        scored = sorted((-sum(map(operator.mul, vector, other)), i, of) for i, of, other in scaled if i != anchor)
        for high, positive, _ in [s for s in scored if s[2] == label][:5]:
            hard = [s for s in scored if s[2] != label and 80 * -high <= 100 * -s[0] <= 100 * -high][:5]
            out |= {(anchor, positive, rank, i, -high, -score) for rank, (score, i, _) in enumerate(hard, 1)}
    return out
