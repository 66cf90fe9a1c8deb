"""Plain-Python versions of the text rules, written from their definitions.

They run row by row on the driver over small test tables only, as an
independent check of the Spark jobs.
"""

from __future__ import annotations

import re
from collections import Counter

import pyarrow.parquet as pq


def ascii_lower(text: str) -> str:
    return text.encode("ascii", "ignore").decode("ascii").lower()


def normalise_stop(term: str) -> str:
    return term.strip(" \t\r\n\x0b\x0c").lower().replace("'", "")


def post_items(text: str, stop_words: set[str], min_single: int = 3) -> Counter:
    t = ascii_lower(text)
    t = re.sub(r"https?://[^ \t\r\n]*", "|", t)
    t = t.replace("'", "")
    t = re.sub(r"[^a-z0-9 ]+", "|", t)
    chunks = []
    for segment in t.split("|"):
        current: list[str] = []
        for word in segment.split(" "):
            if not word:
                continue
            if word in stop_words:
                if current:
                    chunks.append(current)
                current = []
            else:
                current.append(word)
        if current:
            chunks.append(current)
    items = Counter(" ".join(c) for c in chunks if len(c) >= 2)
    words = Counter(w for c in chunks for w in c)
    items.update({w: n for w, n in words.items() if n >= min_single})
    return items


def post_tags(text: str) -> set[str]:
    return {tok[1:] for tok in ascii_lower(text).split(" ") if tok.startswith("#")}


def url_domain(url: str, rules: dict[str, set[str]]) -> str | None:
    u = url.lower()
    u = re.sub(r"^[a-z][a-z0-9+.-]*://", "", u)
    u = re.sub(r"^[^/?#]*@", "", u)
    host = re.match(r"^([^/?#:]*)", u).group(1)
    if not host:
        return None
    if re.fullmatch(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+", host) or "." not in host:
        return host
    labels = host.split(".")
    n = len(labels)
    best = None
    for k in range(1, n + 1):
        for kind in rules.get(".".join(labels[n - k:]), ()):
            if kind == "plain":
                cand = (k, 0, k)
            elif kind == "wildcard":
                if n <= k:
                    continue
                cand = (k + 1, 0, k + 1)
            else:
                cand = (k, 1, k - 1)
            best = cand if best is None or cand > best else best
    suffix_len = best[2] if best else 1
    pos = n - suffix_len
    return labels[pos - 1] if pos >= 1 else None


def parse_rules(lines: list[str]) -> dict[str, set[str]]:
    rules: dict[str, set[str]] = {}
    for line in lines:
        r = line.strip()
        if not r or r.startswith("//"):
            continue
        if r.startswith("!"):
            kind, suffix = "exception", r[1:]
        elif r.startswith("*."):
            kind, suffix = "wildcard", r[2:]
        else:
            kind, suffix = "plain", r
        rules.setdefault(suffix.lower(), set()).add(kind)
    return rules


def us_rows(folder: str) -> list[dict]:
    rows = pq.read_table(f"{folder}/posts.parquet").to_pylist()
    out = []
    for r in rows:
        place = r["place"]
        if r["geo"] is not None or place is None:
            continue
        if place["country"] != "United States" or place["full_name"] is None:
            continue
        ents = r["entities"]
        urls = [u["expanded_url"] if u is not None else None
                for u in ((ents or {}).get("urls") or [])]
        out.append({"place": place["full_name"], "text": r["text"], "urls": urls})
    return out


def keywords_by_place(folder: str) -> dict[tuple[str, str], int]:
    stop_rows = pq.read_table(f"{folder}/stop_terms.parquet").to_pylist()
    normalised = {normalise_stop(r["term"]) for r in stop_rows} - {""}
    single = {t for t in normalised if re.fullmatch(r"[a-z0-9]+", t)}
    totals: Counter = Counter()
    for r in us_rows(folder):
        if r["text"] is None:
            continue
        for item, n in post_items(r["text"], single).items():
            totals[(r["place"], item)] += n
    return {k: v for k, v in totals.items() if k[1] not in normalised}


def hashtags_by_place(folder: str) -> dict[tuple[str, str], int]:
    totals: Counter = Counter()
    for r in us_rows(folder):
        if r["text"] is not None:
            for tag in post_tags(r["text"]):
                totals[(r["place"], tag)] += 1
    return dict(totals)


def domains_by_place(folder: str) -> dict[tuple[str, str], int]:
    rule_rows = pq.read_table(f"{folder}/domain_suffixes.parquet").to_pylist()
    rules = parse_rules([r["rule"] for r in rule_rows])
    totals: Counter = Counter()
    for r in us_rows(folder):
        if r["urls"] and r["urls"][0]:
            d = url_domain(r["urls"][0], rules)
            if d is not None:
                totals[(r["place"], d)] += 1
    return dict(totals)


def grade_tenths(text: str | None) -> int | None:
    """Flesch-Kincaid grade in tenths, word by word as defined."""
    if text is None:
        return None
    t = ascii_lower(text)
    s = max(len(re.findall(r"[.!?]+(?:[ \t\r\n]|\Z)", t)), 1)
    words = re.findall(r"[a-z0-9]+", re.sub(r"[^a-z0-9 \t\r\n]", "", t))
    w = len(words)
    if w == 0:
        return None
    y = 0
    for word in words:
        n = len(re.findall(r"[aeiouy]+", word))
        if re.search(r"[^aeiouyl]e$", word):
            n -= 1
        y += max(n, 1)
    return (39 * w * w + 1180 * y * s - 1554 * s * w) // (10 * s * w)
