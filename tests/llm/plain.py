"""Naive pure-Python reference implementations of the operators."""

import hashlib
import re
from collections import Counter
from itertools import combinations

from xxhash import xxh64_intdigest

_ASSIGNMENT = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
_BASE_SECRETS = (
    ("assign", re.compile(_ASSIGNMENT + r"([A-Za-z0-9+/_.=-]+)", re.I | re.A), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 24),
)


def generate_text(rng, n_words):
    """Generate a text of random nonsense words."""
    syllables = "ka lo mi nu ri so tu vy wo zi po qu hy jo".split()
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(n_words))


def sha256(text):
    return hashlib.sha256((text or "").encode()).hexdigest()


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(sequence, size):
    return [tuple(sequence[i : i + size]) for i in range(len(sequence) - size + 1)]


def base_secrets(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in _BASE_SECRETS
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def compute_quality_metrics(text):
    doc_words = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    counts = Counter(sliding_windows(doc_words, 3))
    starts = [
        i
        for i, window in enumerate(sliding_windows(doc_words, 3))
        if counts[window] > 1
    ]
    n_repeated = len({i + k for i in starts for k in range(3)})
    return {
        "n_words": len(doc_words),
        "word_chars": sum(map(len, doc_words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": n_repeated,
        "base_failed": len(doc_words) < 50 or 100 * n_repeated > 50 * len(doc_words),
    }


def without_repeated_passages(rows, size):
    """Yield each row's words after removing windows that also occur under a lower doc_id."""
    min_doc_ids = {}
    for row in (row for row in rows if row["doc_id"] is not None):
        for window in sliding_windows(words(row["text"]), size):
            min_doc_ids[window] = min(
                min_doc_ids.get(window, row["doc_id"]), row["doc_id"]
            )
    for row in rows:
        doc_words, removed_positions = words(row["text"]), set()
        for i, window in enumerate(sliding_windows(doc_words, size)):
            if row["doc_id"] is not None and min_doc_ids[window] < row["doc_id"]:
                removed_positions.update(range(i, i + size))
        yield [word for i, word in enumerate(doc_words) if i not in removed_positions]


def simhash(text):
    doc_words = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = sliding_windows(doc_words, min(3, len(doc_words))) if doc_words else []
    hashes = [
        f"{xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    bits = [
        "01"[2 * column.count("1") > len(hashes)]
        for column in zip(*hashes, strict=True)
    ]
    return int("".join(bits) or "0", 2)


def hamming_groups(fingerprints, radius):
    """Map each fingerprint to its connected component, linking pairs within the Hamming radius."""
    groups = {fingerprint: {fingerprint} for fingerprint in fingerprints}
    for a, b in combinations(groups, 2):
        if ((a ^ b) % 2**64).bit_count() <= radius and groups[a] is not groups[b]:
            groups[a] |= groups[b]
            groups.update(dict.fromkeys(groups[b], groups[a]))
    return groups
