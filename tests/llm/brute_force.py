"""Brute-force reference implementations that share no code with the corpus operators under test."""

import base64
import math
import os
import re
import string
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations
from pathlib import Path
from statistics import fmean

import numpy as np
import tiktoken
from tokenizers import Tokenizer

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_token_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@cache
def byte_encoding(name: str = "byte_bpe_multi_50k.tiktoken") -> tiktoken.Encoding:
    lines = map(bytes.split, Path(tokenizer_file(name)).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@cache
def word_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))


def pieces(text: str | None, capacity: int) -> list[list[int]]:
    ids = [*word_tokenizer().encode(text or "", add_special_tokens=False).ids, 0]
    return [ids[start : start + capacity] for start in range(0, len(ids), capacity)]


def best_two_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    remaining, bins = sorted(lengths, reverse=True), []
    while remaining:
        current_bin = []
        for length in list(remaining):
            if sum(current_bin) + length <= capacity:
                current_bin.append(length)
                remaining.remove(length)
        free_space = capacity - sum(current_bin[:-1])
        pairs = [
            pair
            for pair in combinations(remaining, 2)
            if current_bin[-1] < sum(pair) <= free_space
        ]
        if len(current_bin) > 1 and pairs:
            pair = max(pairs, key=lambda pair: (sum(pair), min(pair)))
            remaining = sorted(
                (Counter([*remaining, current_bin.pop()]) - Counter(pair)).elements(),
                reverse=True,
            )
            current_bin += pair
        bins.append(sorted(current_bin))
    return bins


def components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    neighbours, component_ids = defaultdict(list), {}
    for src, dst in edges:
        neighbours[src].append(dst)
        neighbours[dst].append(src)
    for root in sorted(nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbours[node]
    return component_ids


def classify_url(url: str | None, rules) -> tuple:
    match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].translate(_LOWERCASE_TABLE), match[2]) if match else ("", "")
    matching_rules = [
        (len(domain + prefix), len(domain), domain + prefix, verdict)
        for verdict, domain, prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return host, path, *max(matching_rules, default=(0, 0, None, "allow"))[2:]


def vector_links(rows: list[tuple], threshold: float = 0.93) -> list[tuple]:
    """Cluster (id, vector, label) rows by cosine similarity; return (id, degree, component, kept)."""
    ids, vectors, labels = (np.array(column) for column in zip(*rows, strict=True))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= threshold) & (
        labels[:, None] == labels
    )
    np.fill_diagonal(adjacency, False)
    component_ids = components(ids.tolist(), ids[np.argwhere(adjacency)].tolist())
    degrees = zip(ids.tolist(), adjacency.sum(axis=1).tolist(), strict=True)
    return sorted(
        (key, degree, component_ids[key], component_ids[key] == key)
        for key, degree in degrees
    )


def find_known_secrets(text: str | None) -> list[tuple]:
    assignment_pattern = (
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
    )
    assignment_pattern += "([A-Za-z0-9+/_.=-]+)"
    text = text or ""
    assignments = re.finditer(assignment_pattern, text.translate(_LOWERCASE_TABLE))
    matches = [("assign", m.span(), 12) for m in assignments if len(m[2]) >= 12]
    matches += [("access", m.span(), 18) for m in re.finditer("AKIA[A-Z0-9]+", text)]
    matches += [("hex", m.span(), 16) for m in re.finditer("[0-9a-f]+", text)]
    spans = [
        (kind, start, end)
        for kind, (start, end), min_length in matches
        if end - start >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def cluster_by_shingles(
    texts: dict, shingle_size: int = 5, threshold_pct: int = 75
) -> list[tuple]:
    """Cluster texts keyed by id by Jaccard similarity; return (id, shingle count, component)."""
    sizes, postings = {}, defaultdict(list)
    for key, text in texts.items():
        words = re.findall(
            r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWERCASE_TABLE)
        )
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingles = {" ".join(words[start : start + shingle_size]) for start in starts}
        sizes[key] = len(shingles)
        for shingle in shingles:
            postings[shingle].append(key)
    overlaps = Counter(
        pair for keys in postings.values() for pair in combinations(keys, 2)
    )
    edges = [
        (src, dst)
        for (src, dst), intersection in overlaps.items()
        if 100 * intersection
        >= threshold_pct * (sizes[src] + sizes[dst] - intersection)
    ]
    component_ids = components(texts, edges)
    return sorted((key, sizes[key], component_ids[key]) for key in texts)


def count_wordpieces(
    word: str, initial_pieces: set[str], continuation_pieces: set[str]
) -> int:
    count = 0
    while word:
        matches = [
            p
            for p in (continuation_pieces if count else initial_pieces)
            if word.startswith(p)
        ]
        if not matches:
            return 0
        word, count = word[max(map(len, matches)) :], count + 1
    return count


def terms(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWERCASE_TABLE)
    )


def one_edit_apart(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(left, right)) == 1
    prefix_length = len(os.path.commonprefix([left, right]))
    return shorter[prefix_length:] == longer[prefix_length + 1 :]


def variant_groups(counts: dict[str, int]) -> list[tuple]:
    """Group spelling variants by pairwise comparison; return (word, form, root, n, n_near, form_n)."""
    neighbours = {
        word: [other for other in counts if one_edit_apart(word, other)]
        for word in counts
    }
    forms = {}
    for word, candidates in neighbours.items():
        best = min(
            candidates,
            key=lambda candidate: (-counts[candidate], candidate),
            default=None,
        )
        forms[word] = best if best and counts[best] >= 2 * counts[word] else None

    def find_root(word: str) -> str:
        return find_root(forms[word]) if forms[word] else word

    return [
        (
            word,
            forms[word],
            find_root(word),
            counts[word],
            len(neighbours[word]),
            counts.get(forms[word]),
        )
        for word in sorted(counts)
    ]


def overlap(
    text: str | None, items: list[tuple], min_words: int = 10, threshold_pct: int = 100
) -> tuple:
    """Match a text against item n-grams; return its word count, matched positions and item ids."""
    words = terms(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_terms = terms(item_text)
        n = min(min_words, -(-threshold_pct * len(item_terms) // 100))
        ngrams = {
            tuple(item_terms[start : start + n])
            for start in range(len(item_terms) - n + 1)
        }
        for start in range(len(words) if item_terms else 0):
            if tuple(words[start : start + n]) in ngrams:
                matched_positions.update(range(start, start + n))
                matched_ids.add(item_id)
    return len(words), sorted(matched_positions), sorted(map(str, matched_ids - {None}))


def rank_documents(docs: list[tuple], items: list[tuple], top: int = 10) -> list[tuple]:
    """Score all documents for each item with BM25; return the top (item_id, rank, doc_id, score)."""
    term_freqs = [(doc_id, tf) for doc_id, text in docs if (tf := Counter(terms(text)))]
    total_terms = sum(tf.total() for _, tf in term_freqs)
    doc_freqs = Counter(t for _, tf in term_freqs for t in tf)

    def score(tf: Counter, query_terms: list[str]) -> int:
        length_norm = 8 * (25 + 75 * tf.total() * len(term_freqs) // total_terms)
        return sum(
            math.floor(
                1000 * math.log((2 * len(term_freqs) + 2) / (2 * doc_freqs[term] + 1))
            )
            * (10**9 * tf[term] // (1000 * tf[term] + length_norm))
            for term in query_terms
        )

    ranked = []
    for item_id, text in dict.fromkeys(items):
        scores = sorted(
            (-score(tf, terms(text)), doc_id)
            for doc_id, tf in term_freqs
            if doc_id is not None
        )
        top_docs = enumerate(scores[:top], 1)
        ranked += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in top_docs
            if neg_score
        ]
    return ranked


def _ngrams(text: str) -> Counter:
    """Count hashed character 1- to 4-grams, collapsing each run of non-letters into one separator."""
    normalised = re.sub(r"[\W\d_]+", "\0", f" {text.lower()} ")
    bucket_counts = Counter()
    for start in range(len(normalised)):
        hash_value = 0
        for char in normalised[start : start + 4]:
            hash_value = (hash_value + ord(char) + 1) * 0x9E3779B1 % 2**32
            bucket_counts[hash_value >> 15] += 1
    return bucket_counts


def languages(training_data: list[tuple], texts: list[str]) -> list[tuple]:
    """Predict a (label, score) for each text from (text, label) training examples.

    Trains one binary classifier for every split of the labels into two groups.
    """
    langs = sorted({label for _, label in training_data})
    examples = {
        lang: [text for text, label in training_data if label == lang] for lang in langs
    }
    counts = {lang: sum(map(_ngrams, examples[lang]), Counter()) for lang in langs}
    totals = {lang: counts[lang].total() for lang in langs}

    def mean_freq(bucket: int, group) -> float:
        return fmean(counts[lang][bucket] / totals[lang] for lang in group)

    def train_classifier(positives: tuple):
        negatives = set(langs) - set(positives)
        log_odds = {}
        for bucket in sum(counts.values(), Counter()):
            smoothing = 0.02 * mean_freq(bucket, langs)
            log_odds[bucket] = math.log(
                (mean_freq(bucket, positives) + smoothing)
                / (mean_freq(bucket, negatives) + smoothing)
            )
        pos_scores, neg_scores = (
            [
                sum(mean_freq(bucket, [lang]) * log_odds[bucket] for bucket in log_odds)
                for lang in group
            ]
            for group in (positives, negatives)
        )
        threshold = (min(pos_scores) + max(neg_scores)) / 2
        scale = (fmean(pos_scores) - fmean(neg_scores)) / 2

        def margin(text: str) -> float:
            buckets = list(_ngrams(text).elements())
            mean = (
                fmean(log_odds.get(bucket, threshold) - threshold for bucket in buckets)
                / scale
            )
            return 6 * math.sqrt(min(1, len(buckets) / 400)) * mean

        return lambda text, lang: margin(text) * (1 if lang in positives else -1)

    splits = [
        split
        for size in range(1, len(langs))
        for split in combinations(langs[1:], size)
    ]
    classifiers = list(map(train_classifier, splits))
    weights = {
        lang: [
            1 + sum(clf(text, lang) > 0 for text in examples[lang])
            for clf in classifiers
        ]
        for lang in langs
    }

    def predict(text: str) -> tuple:
        losses = {
            lang: [math.log1p(math.exp(-clf(text, lang))) for clf in classifiers]
            for lang in langs
        }
        scores = {
            lang: math.exp(-2 * fmean(losses[lang], weights[lang])) for lang in langs
        }
        return max(langs, key=scores.get), max(scores.values()) / sum(scores.values())

    return list(map(predict, texts))


def find_all_secrets(text: str | None, allow_list) -> list[tuple]:
    """Find known secret patterns and high-entropy strings, recomputing entropy for every window."""

    def entropy(window: str) -> float:
        return -sum(
            count / 20 * math.log2(count / 20) for count in Counter(window).values()
        )

    def is_allowed(candidate: str) -> bool:
        return any(re.fullmatch(pattern, candidate) for pattern in allow_list)

    spans = find_known_secrets(text)
    charsets = {
        "hex": ("[0-9A-Fa-f]", 3.0),
        "base32": ("[A-Z2-7]", 3.5),
        "base64": (".", 3.8),
    }
    for candidate in re.finditer("[A-Za-z0-9+/_-]{20,}", text or ""):
        if is_allowed(candidate[0]) or all(map(is_allowed, candidate[0].split("/"))):
            continue
        for name, (char_class, min_entropy) in charsets.items():
            for match in re.compile(char_class + "{20,}").finditer(
                text, *candidate.span()
            ):
                covered = {
                    position
                    for _, start, end in spans
                    for position in range(start, end)
                }
                peak_entropy = max(
                    entropy(match[0][end - 20 : end])
                    for end in range(20, len(match[0]) + 1)
                )
                if peak_entropy >= min_entropy and not covered.issuperset(
                    range(*match.span())
                ):
                    spans.append((f"entropy_{name}", *match.span()))
    return sorted(spans, key=lambda span: span[1])
