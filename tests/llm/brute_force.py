"""Brute-force reference implementations of the corpus operators."""

import math
from collections import Counter, defaultdict
from itertools import combinations


def shingles(text, width=5):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return frozenset(tuple(words[start : start + width]) for start in starts)


def find_component_roots(nodes, edges):
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        low, high = sorted((find(src), find(dst)))
        parent[high] = low
    return {node: find(node) for node in nodes}


def cluster_by_jaccard(texts_by_id, threshold_pct):
    """Map each id to the smallest id in its connected component of Jaccard-similar texts."""
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts_by_id.items()}
    edges = [
        (id_a, id_b)
        for (id_a, a), (id_b, b) in combinations(shingle_sets.items(), 2)
        if a and 100 * len(a & b) >= threshold_pct * len(a | b)
    ]
    return find_component_roots(texts_by_id, edges)


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, a in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(target, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def remove_repeats_naive(rows, window_size):
    """Return the remaining bytes and the removed spans for each (id, text) row."""
    rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_doc_ids = {}
    for doc_id, data in sorted(row for row in rows if row[0] is not None):
        for start in range(len(data) - window_size + 1):
            min_doc_ids.setdefault(data[start : start + window_size], doc_id)
    results = []
    for doc_id, data in rows:
        spans = []
        for start in range(len(data) - window_size + 1) if doc_id is not None else ():
            if min_doc_ids[data[start : start + window_size]] < doc_id:
                span_start = (
                    spans.pop()[0] if spans and spans[-1][1] >= start else start
                )
                spans.append((span_start, start + window_size))
        remaining = bytearray(data)
        for start, end in reversed(spans):
            del remaining[start:end]
        results.append((bytes(remaining), spans))
    return results


def apply_merges_naive(symbols, merges):
    for left, right, merged in merges:
        result = []
        for symbol in symbols:
            if result and (result[-1], symbol) == (left, right):
                result[-1] = merged
            else:
                result.append(symbol)
        symbols = result
    return list(symbols)


class ReferenceKneserNey:
    """Interpolated modified Kneser-Ney model, following the recursive textbook definition."""

    def __init__(self, texts, order):
        self.order = order
        counts = {
            order: Counter(ngram for text in texts for ngram in self.ngrams(text))
        }
        for n in range(order - 1, 0, -1):
            counts[n] = Counter(ngram[1:] for ngram in counts[n + 1])
        self.following = defaultdict(dict)
        for ngram, count in (
            item for level in counts.values() for item in level.items()
        ):
            self.following[ngram[:-1]][ngram[-1]] = count
        self.discounts = {
            n: self.estimate(Counter(level.values())) for n, level in counts.items()
        }

    @staticmethod
    def estimate(t):
        if all(t[count] for count in (1, 2, 3, 4)):
            y = t[1] / (t[1] + 2 * t[2])
            discounts = [
                1 - 2 * y * t[2] / t[1],
                2 - 3 * y * t[3] / t[2],
                3 - 4 * y * t[4] / t[3],
            ]
            if min(discounts) > 0:
                return [0, *discounts]
        return [0, 0.5, 1, 1.5]

    def ngrams(self, text):
        symbols = ["begin"] * (self.order - 1) + list((text or "").encode()) + ["end"]
        return [
            tuple(symbols[i : i + self.order])
            for i in range(len(symbols) - self.order + 1)
        ]

    def probability(self, ngram):
        if not ngram:
            return 1 / 255
        backoff_prob = self.probability(ngram[1:])
        next_counts = self.following.get(ngram[:-1])
        if not next_counts:
            return backoff_prob
        discounts = self.discounts[len(ngram)]
        count = next_counts.get(ngram[-1], 0)
        backoff_mass = sum(discounts[min(n, 3)] for n in next_counts.values())
        return (count - discounts[min(count, 3)] + backoff_mass * backoff_prob) / sum(
            next_counts.values()
        )

    def perplexity(self, text):
        ngrams = self.ngrams(text)
        return math.exp(
            -sum(math.log(self.probability(ngram)) for ngram in ngrams) / len(ngrams)
        )
