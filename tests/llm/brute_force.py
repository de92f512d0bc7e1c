"""Brute-force reference implementations that compute the operators' expected results."""

import re
from collections import Counter
from fractions import Fraction
from functools import cache

from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from reelmart.llm.tokens import get_vocabulary_path


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@cache
def tokenizer(name):
    instance = Tokenizer.from_file(get_vocabulary_path(name))
    instance.encode_special_tokens = True
    return instance


def token_ids(name, text):
    return [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, 0]


def is_luhn_valid(digits):
    values = [
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    ]
    return sum(value - 9 * (value > 9) for value in values) % 10 == 0


def find_base_pii_spans(text):
    def extract_digits(match):
        return re.sub("[^0-9]", "", match)

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda m: 13 <= len(extract_digits(m)) <= 19
            and is_luhn_valid(extract_digits(m)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda m: 9 <= len(extract_digits(m)) <= 15,
        ),
    }
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def simhash(text):
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [tokens[n : n + 4] for n in range(max(len(tokens) - 3, 1))] if tokens else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def hamming_components(fingerprints, max_distance):
    edges = (
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    )
    return connected_components(fingerprints, edges)


def find_nearest_neighbors(queries, codes, k, skip_own_id=False):
    neighbors = []
    for query_id, query in queries.items():
        candidate_ids = (n for n in codes if not (skip_own_id and n == query_id))
        top_k = sorted(((query ^ codes[n]).bit_count(), n) for n in candidate_ids)[:k]
        neighbors += [
            (query_id, rank, n, distance) for rank, (distance, n) in enumerate(top_k, 1)
        ]
    return sorted(neighbors)


def find_similar_lines(texts, threshold=Fraction(4, 5)):
    """Return, for each text in order, the indices of lines that nearly duplicate an earlier line.

    Lines are compared across all texts by the Jaccard similarity of their word sets.
    """
    seen_word_sets, duplicate_indices = [], []
    for text in texts:
        duplicate_indices.append([])
        for line_index, line in enumerate((text or "").split("\n")):
            if word_set := set(words(line)):
                overlaps = (
                    (len(word_set & other), len(other)) for other in seen_word_sets
                )
                if any(
                    overlap * threshold.denominator
                    >= (len(word_set) + n - overlap) * threshold.numerator
                    for overlap, n in overlaps
                ):
                    duplicate_indices[-1].append(line_index)
                seen_word_sets.append(word_set)
    return duplicate_indices


def compute_rule_statistics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[n : n + 5]) for n in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        n + offset
        for n, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall("[#*$%&|<>]", text or "")),
        sum(count - 1 for count in Counter(lines).values()),
        len(repeated_positions),
        len(tokens) < 10 or 100 * len(repeated_positions) > 20 * len(tokens),
    )


def compute_source_targets(source_sizes, weight_pattern=(5, 2, 1)):
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {
        source: weight_pattern[n % len(weight_pattern)]
        for n, source in enumerate(sorted_sources)
    }
    capped_targets = {}
    while True:
        remaining = sum(source_sizes.values()) - sum(capped_targets.values())
        targets = {
            source: remaining * w / sum(weights.values())
            for source, w in weights.items()
        }
        sources_over_cap = [
            source
            for source, target in targets.items()
            if target > 3 * source_sizes[source]
        ]
        if not sources_over_cap:
            return targets | capped_targets
        for source in sources_over_cap:
            capped_targets[source] = 3 * source_sizes[source]
            del weights[source]


def to_signed_int64(value):
    return value - (value >> 63 << 64)
