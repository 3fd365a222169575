"""Naive reference implementations of the corpus operators."""

import re
from collections import Counter
from itertools import combinations, groupby

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def find_removed_spans(texts, length=100):
    """Map each ID to the byte spans covered by previously seen windows and the remaining bytes."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        covered = [False] * len(data)
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                covered[start : start + length] = [True] * length
            seen.add(data[start : start + length])
        runs = [
            [*run]
            for is_removed, run in groupby(range(len(data)), covered.__getitem__)
            if is_removed
        ]
        remaining = bytes(
            byte for byte, is_removed in zip(data, covered) if not is_removed
        )
        results[doc_id] = [(run[0], run[-1] + 1) for run in runs], remaining
    return results


def shingles(text):
    words = WORD_PATTERN.findall(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, 1))
        if words
    }


def connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def near_duplicate_groups(texts):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    overlaps = (
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in combinations(shingle_sets, 2)
    )
    edges = [
        (a, b)
        for a, b, n in overlaps
        if n and 4 * n >= 3 * len(shingle_sets[a] | shingle_sets[b])
    ]
    labels = connected_components(shingle_sets, edges)
    return {
        i: (i, len(shingle_sets[i]), labels[i], labels[i] == i) for i in shingle_sets
    }


def repeated_words(words, n):
    """Return the words covered by any n-gram that occurs more than once."""
    ngrams = [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]
    counts = Counter(ngrams)
    covered = {
        start + i
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(n)
    }
    return [words[index] for index in covered]


def repetition_counts(text):
    text = text or ""
    words = WORD_PATTERN.findall(text)
    line_counts = Counter(filter(WORD_PATTERN.search, text.split("\n")))
    duplicate_lines = [
        line for line, count in line_counts.items() for _ in range(count - 1)
    ]
    n_repeated_words = len(repeated_words(words, 8))
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": len(duplicate_lines),
        "n_repeat_words": n_repeated_words,
        "base_failed": len(words) < 20 or 100 * n_repeated_words > 30 * len(words),
        "dup_line_chars": sum(
            map(len, WORD_PATTERN.findall(" ".join(duplicate_lines)))
        ),
        **{
            f"dup_{n}gram_chars": sum(map(len, repeated_words(words, n)))
            for n in (3, 5, 8, 12)
        },
    }


def _digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def _is_card_number(value):
    digits = _digits(value)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


_BASE_KINDS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(float, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", _is_card_number),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 9 <= len(_digits(value)) <= 15),
}


def find_base_pii_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in _BASE_KINDS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
