"""Slow, direct versions of the corpus operators, for comparison on small tables."""

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def url(row_url):
    rest = row_url.split("://", 1)[1] if row_url and "://" in row_url else ""
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host):])[0]
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    host = lower(host)
    fits = [r for r in rules if (("." + host).endswith("." + r.split("/")[0])) and path.startswith(r[r.index("/"):])]
    rule = max(fits, key=len, default=None)
    return host, path, rule, rules.get(rule)


def luhn(digits):
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += sum(divmod(2 * d, 10)) if i % 2 else d
    return total % 10 == 0


def personal(text):
    text = text or ""
    spans = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    spans += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(p) <= 255 for p in m[0].split("."))]
    digits = lambda s: re.sub("[^0-9]", "", s)
    spans += [("card", *m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 13 <= len(digits(m[0])) <= 19 and luhn(digits(m[0]))]
    spans += [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(digits(m[0])) <= 15]
    count = Counter(k for k, _, _ in spans)
    listed = ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
    return (*(count[k] for k in ("email", "ip", "card", "phone")), hashlib.sha256(listed.encode()).hexdigest())


def shingles(text, size):
    words = WORD.findall(lower(text))
    if not words:
        return frozenset()
    return frozenset(tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1)))


def near_duplicates(rows, size, percent):
    sets = {i: shingles(t, size) for i, t in rows}
    at = defaultdict(set)
    for i, s in sets.items():
        for g in s:
            at[g].add(i)
    label = {i: i for i in sets}

    def root(i):
        while label[i] != i:
            i = label[i]
        return i
    for i, s in sets.items():
        for j, n in Counter(j for g in s for j in at[g] if j < i).items():
            if 100 * n >= percent * (len(s) + len(sets[j]) - n):
                a, b = sorted((root(i), root(j)))
                label[b] = a
    return {i: (len(s), root(i), root(i) == i) for i, s in sets.items()}


def quality(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    count = Counter(runs)
    repeated = {k for i, r in enumerate(runs) if count[r] > 1 for k in range(i, i + 8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated),
            len(words) < 20 or 100 * len(repeated) > 30 * len(words))


def contamination(text, items, size=10):
    find = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    words, hit, found = find(text), set(), set()
    for item_id, item in items:
        w = find(item)
        n = min(size, len(w))
        windows = {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if n else set()
        for i in range(len(words) - n + 1):
            if n and tuple(words[i:i + n]) in windows:
                hit |= set(range(i, i + n))
                found.add(str(item_id))
    return len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)


def payloads(rows):
    first = {}
    for i, html in sorted(rows):
        first.setdefault(html or "", i)
    out = {}
    for i, html in rows:
        data = (html or "").encode()
        again = len(data) >= 100 and first[html or ""] != i
        out[i] = (len(data), hashlib.sha256(data).hexdigest(), "revisit" if again else "response", first[html or ""] if again else None)
    return out


def crc(ids):
    return zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))


def ranked(docs, items, top=10):
    """(item, rank, doc, score) with whole numbers throughout."""
    find = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(t))
    counts = {i: Counter(find(t)) for i, t in docs if find(t)}
    size = {i: sum(c.values()) for i, c in counts.items()}
    df = Counter(t for c in counts.values() for t in c)
    every = sum(size.values())
    out = set()
    for item, text in items:
        scores = []
        for i, c in counts.items():
            m = 100 - 90 + (90 * size[i] * len(counts)) // every
            score = sum(math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * df[t] + 1))) * ((1000000000 * c[t]) // (1000 * c[t] + 8 * m))
                        for t in set(find(text)) if c[t])
            if score > 0:
                scores.append((-score, i))
        out |= {(item, k, i, -s) for k, (s, i) in enumerate(sorted(scores)[:top], 1)}
    return out


def vector_links(rows, similarity=0.95):
    """(links, component) per id, from the cosines of all pairs."""
    usable = {i: np.array(v, float) for i, v in rows if v and None not in v and np.isfinite(np.array(v, float)).all() and any(v)}
    names = sorted(usable)
    x = np.stack([usable[i] / np.linalg.norm(usable[i]) for i in names]) if names else np.zeros((0, 1))
    linked = x @ x.T >= similarity
    label, count = {i: i for i, _ in rows}, {i: 0 for i, _ in rows}
    for k, i in enumerate(names):
        count[i] = int(linked[k].sum()) - 1
    changed = True
    while changed:
        changed = False
        for k, i in enumerate(names):
            low = min(label[names[j]] for j in np.flatnonzero(linked[k]))
            changed |= low < label[i]
            label[i] = low
    return {i: (count[i], label[i]) for i in label}
