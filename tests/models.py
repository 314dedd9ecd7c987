"""Small, obviously-correct Python models of the queries, used as test oracles.

They run on the driver over a few thousand rows; the library never does.
"""

from __future__ import annotations

import heapq
import re
from collections import defaultdict

import pyarrow.parquet as pq

from vertexloom.functions.links import links_of


def read_lines(folder: str, table: str) -> list[str]:
    return pq.read_table(f"{folder}/{table}.parquet").column("line").to_pylist()


def read_rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def java_split(line: str) -> list[str]:
    """String.split on tabs: trailing empty fields dropped, '' gives ['']."""
    if line == "":
        return [""]
    parts = line.split("\t")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def decode(body: str) -> str | None:
    return None if body == "\\N" else body.replace("\\n", "\n")


def accepted(lines):
    for line in lines:
        parts = java_split(line)
        if len(parts) >= 4:
            yield line, parts


def kept(lines) -> dict[str, tuple[str, str | None, int]]:
    """title -> (kept line, body, copies)."""
    out: dict[str, list] = {}
    for line, parts in accepted(lines):
        title = parts[1]
        if title not in out or line < out[title][0]:
            copies = out.get(title, [None, None, 0])[2]
            out[title] = [line, decode(parts[3]), copies]
        out[title][2] += 1
    return {t: tuple(v) for t, v in out.items()}


def article_links(lines) -> dict[str, tuple[list[str], bool]]:
    return {t: links_of(body) for t, (_, body, _) in kept(lines).items()}


def ranks(titles, links: dict[str, list[str]], n: float, steps: int = 10) -> dict:
    rank = {t: 1.0 / n for t in titles}
    for _ in range(steps):
        s = defaultdict(float)
        for src in titles:
            out = links.get(src, [])
            for dst in out:
                if dst in rank:
                    s[dst] += rank[src] / len(out)
        rank = {t: (0.15 / n + 0.85 * s[t]) if s[t] != 0 else rank[t] for t in titles}
    return rank


def ranks_vote_to_halt(titles, links, n: float):
    """(rank, halted_step) per vertex and the last step, as the vote-to-halt run defines them."""
    rank = {t: 1.0 / n for t in titles}
    halted = {t: None for t in titles}
    inbox: dict = {}
    step = 0
    while True:
        new_rank, active = {}, {}
        for t in titles:
            s = inbox.get(t, 0.0)
            new = (0.15 / n + 0.85 * s) if s != 0 else rank[t]
            halt = (step >= 10 and abs(new - rank[t]) < 0.01 / n) or step >= 30
            new_rank[t], active[t] = new, not halt
            halted[t] = None if not halt else (halted[t] if halted[t] is not None else step)
        rank = new_rank
        sent = 0
        inbox = defaultdict(float)
        for src in titles:
            out = links.get(src, [])
            if active[src] and out:
                for dst in out:
                    sent += 1
                    if dst in rank:
                        inbox[dst] += rank[src] / len(out)
        if sent == 0 and not any(active.values()):
            return rank, halted, step
        step += 1


# ---------------------------------------------------------------- graph files

INT = re.compile(r"[+-]?[0-9]+")
BLANK = re.compile(r"[ \t\n\x0b\f\r]*")
COMMENT = re.compile(r"[ \t\n\x0b\f\r]*#")


def classify(line: str):
    """(kind, id, dst, value, bad)."""
    if BLANK.fullmatch(line):
        return "blank", None, None, None, None
    if COMMENT.match(line):
        return "comment", None, None, None, None
    parts = java_split(line)
    n = len(parts)
    if n in (2, 3):
        raw = parts[-1]
        value = int(raw) if INT.fullmatch(raw) else None
        if value is not None and not (-(2**63) <= value < 2**63):
            value = None
        if value is None:
            return "rejected", None, None, None, raw
        if n == 3:
            return "edge", parts[0], parts[1], value, None
        return "start", parts[0], None, value, None
    return ("vertex" if n == 1 else "wide"), parts[0], None, None, None


def graph_model(lines):
    vertices: dict[str, int] = defaultdict(int)
    edges: list[tuple[str, str, int]] = []
    starts: dict[str, list[int]] = defaultdict(list)
    kinds: dict[str, int] = defaultdict(int)
    rejected = []
    for line in lines:
        kind, vid, dst, value, bad = classify(line)
        kinds[kind] += 1
        if vid is not None:
            vertices[vid] += 1
        if kind == "edge":
            edges.append((vid, dst, value))
        elif kind == "start":
            starts[vid].append(value)
        elif kind == "rejected":
            rejected.append((line, bad))
    return dict(vertices), edges, {k: min(v) for k, v in starts.items()}, dict(kinds), rejected, {
        k: len(v) for k, v in starts.items()
    }


def least_distances(vertices, edges, starts, max_hops: int | None = None):
    """Label-correcting shortest paths; with max_hops, synchronous rounds."""
    adj = defaultdict(list)
    for s, d, w in edges:
        if d in vertices and s in vertices:
            adj[s].append((d, w))
    dist = {v: None for v in vertices}
    for v, d in starts.items():
        if v in dist:
            dist[v] = d if dist[v] is None else min(dist[v], d)
    if max_hops is not None:
        for _ in range(max_hops):
            new = dict(dist)
            for s in vertices:
                if dist[s] is None:
                    continue
                for d, w in adj[s]:
                    c = dist[s] + w
                    if new[d] is None or c < new[d]:
                        new[d] = c
            dist = new
        return dist
    heap = [(d, v) for v, d in dist.items() if d is not None]
    heapq.heapify(heap)
    while heap:
        d, v = heapq.heappop(heap)
        if d != dist[v]:
            continue
        for t, w in adj[v]:
            c = d + w
            if dist[t] is None or c < dist[t]:
                dist[t] = c
                heapq.heappush(heap, (c, t))
    return dist


def components(vertices, pairs):
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        if a in parent and b in parent:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    roots = {v: find(v) for v in vertices}
    least = {}
    for v, r in roots.items():
        least[r] = min(least.get(r, v), v)
    return {v: least[r] for v, r in roots.items()}
