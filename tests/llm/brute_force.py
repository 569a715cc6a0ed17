"""Naive pure-Python reference implementations of the text operators."""

import hashlib
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Sequence
from itertools import combinations, groupby

import pyarrow.parquet as pq

from tests.llm.corpora import Document
from txnlens.sources.catalog import table_path


def table(data_dir: str, name: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(table_path(data_dir, name), columns=list(columns)).to_pylist()
    return [tuple(row.values()) for row in rows]


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def words(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def utf8(text: str | None) -> bytes:
    return (text or "").encode()


def ascii_lower(text: str | None) -> str:
    return utf8(text).lower().decode()


def windows(tokens: Sequence, width: int) -> list[Sequence]:
    return [tokens[i : i + width] for i in range(len(tokens) - width + 1)]


def quality_measures(text: str | None) -> tuple[int, ...]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = windows(tokens, 3)
    counts = Counter(trigrams)
    covered = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(covered),
    )


def repeats(docs: Sequence[Document], tokenize: Callable, width: int) -> list[tuple]:
    """Return (id, token count, spans seen in an earlier document, remaining tokens) per document."""
    earliest = {}
    for doc_id, text in docs:
        for window in windows(tokenize(text), width) if doc_id is not None else ():
            earliest[window] = min(earliest.get(window, doc_id), doc_id)
    results = []
    for doc_id, text in docs:
        tokens = tokenize(text)
        dup_mask = [False] * len(tokens)
        for i, window in enumerate(
            windows(tokens, width) if doc_id is not None else ()
        ):
            if earliest[window] < doc_id:
                dup_mask[i : i + width] = [True] * width
        runs = (
            list(run)
            for dup, run in groupby(range(len(tokens)), dup_mask.__getitem__)
            if dup
        )
        remaining = [token for token, dup in zip(tokens, dup_mask) if not dup]
        results.append(
            (doc_id, len(tokens), [(run[0], run[-1] + 1) for run in runs], remaining)
        )
    return results


def smallest_reachable(edges: Sequence[tuple]) -> dict:
    parent = {}

    def find_root(node):
        while parent.setdefault(node, node) != node:
            node = parent[node]
        return node

    for src, dst in edges:
        low, high = sorted([find_root(src), find_root(dst)])
        parent[high] = low
    return {node: find_root(node) for node in parent}


def near_duplicate_groups(
    docs: Sequence[Document], width: int, percent: int = 80
) -> list[tuple]:
    tokenized = [words(ascii_lower(text)) for _, text in docs]
    shingle_sets = [
        set(windows(doc, width) or ([doc] if doc else [])) for doc in tokenized
    ]
    postings = defaultdict(list)
    for row, shingles in enumerate(shingle_sets):
        for shingle in shingles:
            postings[shingle].append(row)
    pairs = {
        pair
        for rows in set(map(tuple, postings.values()))
        for pair in combinations(rows, 2)
    }

    def is_similar(left: set, right: set) -> bool:
        overlap = len(left & right)
        return 100 * overlap >= percent * (len(left) + len(right) - overlap)

    roots = smallest_reachable(
        [(a, b) for a, b in pairs if is_similar(shingle_sets[a], shingle_sets[b])]
    )
    ids = defaultdict(list)
    for row, (doc_id, _) in enumerate(docs):
        ids[roots.get(row, row)] += [] if doc_id is None else [doc_id]
    min_ids = [min(ids[roots.get(row, row)], default=None) for row in range(len(docs))]
    return [
        (i, len(s), min_id, i == min_id)
        for (i, _), s, min_id in zip(docs, shingle_sets, min_ids)
    ]


def edit_distances(
    pattern: Sequence, text: Sequence, free_start: bool = True
) -> list[int]:
    """Return the last edit distance matrix row; ``free_start`` lets a match begin at any offset."""
    row = [0 if free_start else j for j in range(len(text) + 1)]
    for i, symbol in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_symbol in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (symbol != text_symbol),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row


def min_bin_count(
    lengths: Sequence[int], capacity: int, free_space: tuple[int, ...] = ()
) -> int:
    if not lengths:
        return len(free_space)
    length, *rest = lengths
    placements = {
        tuple(sorted((*free_space[:i], available - length, *free_space[i + 1 :])))
        for i, available in enumerate((*free_space, capacity))
        if available >= length
    }
    return min(min_bin_count(rest, capacity, placement) for placement in placements)


def match_url_rule(url: str | None, rules: Sequence[tuple[str, str]]) -> tuple:
    """Return the URL's host and path, the longest matching rule and that rule's action."""
    rest = url.partition("://")[2] if url else ""
    host, path = re.match(r"([^/?#]*)([^?#]*)", rest).groups()
    host, matches = ascii_lower(host), []
    for action, rule in rules:
        domain, slash, prefix = rule.partition("/")
        if f".{host}".endswith(f".{domain}") and path.startswith(slash + prefix):
            matches.append((len(rule), rule, action))
    return host, path, *max(matches, default=(0, None, None))[1:]


def conversation_digests(turns: Sequence[tuple]) -> list[tuple]:
    """Return each conversation's id, turn count and digest, plus assistant text length and digest."""
    by_id = defaultdict(list)
    for conv_id, turn, role, text in turns:
        by_id[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    digests = []
    for conv_id, rows in by_id.items():
        messages = [(role, text) for *_, role, text in sorted(rows)]
        loss_text = "".join(text for role, text in messages if role == "assistant")
        conv_digest = sha256("".join(f"{role}\n{text}\n" for role, text in messages))
        digests.append(
            (conv_id, len(messages), conv_digest, len(loss_text), sha256(loss_text))
        )
    return digests
