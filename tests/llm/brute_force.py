"""Brute-force reference implementations that compute the expected output of each operator."""

import hashlib
import re
from collections import Counter
from collections.abc import Sequence
from itertools import compress, groupby

import xxhash


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def sliding_windows(sequence: Sequence, size: int) -> list:
    return [sequence[start : start + size] for start in range(len(sequence) - size + 1)]


def mark_repeated_windows(sequences: list[Sequence], size: int) -> list[list[bool]]:
    counts = Counter(
        window for sequence in sequences for window in sliding_windows(sequence, size)
    )
    masks = [[False] * len(sequence) for sequence in sequences]
    for sequence, mask in zip(sequences, masks):
        for start, window in enumerate(sliding_windows(sequence, size)):
            if counts[window] > 1:
                mask[start : start + size] = [True] * size
    return masks


def drop_marked(sequence: Sequence, mask: list[bool]) -> list:
    return list(compress(sequence, (not is_marked for is_marked in mask)))


def word_removal(docs: list[dict], window_size: int) -> list[dict]:
    texts = [tuple(split_words(doc["text"])) for doc in docs]
    return [
        {
            "doc_id": doc["doc_id"],
            "n_words": len(words),
            "n_removed": sum(mask),
            "kept": drop_marked(words, mask),
        }
        for doc, words, mask in zip(
            docs, texts, mark_repeated_windows(texts, window_size)
        )
    ]


def byte_removal(docs: list[dict], window_size: int) -> list[dict]:
    texts = [(doc["text"] or "").encode() for doc in docs]
    return [
        {
            "doc_id": doc["doc_id"],
            "n_bytes": len(text),
            "n_removed": sum(mask),
            "n_spans": sum(is_marked for is_marked, _ in groupby(mask)),
            "kept_bytes": bytes(drop_marked(text, mask)),
        }
        for doc, text, mask in zip(
            docs, texts, mark_repeated_windows(texts, window_size)
        )
    ]


def fingerprint(text: str | None) -> int:
    words = split_words(lower_ascii(text))
    shingles = sliding_windows(words, min(3, len(words))) if words else []
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def connected_components(nodes: set, has_edge) -> set[frozenset]:
    components: list[set] = []
    for node in nodes:
        adjacent = [
            component
            for component in components
            if any(has_edge(node, other) for other in component)
        ]
        components = [
            component for component in components if component not in adjacent
        ] + [{node}.union(*adjacent)]
    return set(map(frozenset, components))


def near_duplicate_groups(docs: list[dict]) -> list[dict]:
    rows = [
        {"doc_id": doc["doc_id"], "fingerprint": fingerprint(doc["text"])}
        for doc in docs
    ]
    for component in connected_components(
        {row["fingerprint"] for row in rows}, lambda a, b: (a ^ b).bit_count() <= 3
    ):
        members = [row for row in rows if row["fingerprint"] in component]
        min_doc_id = min(
            (row["doc_id"] for row in members if row["doc_id"] is not None),
            default=None,
        )
        for row in members:
            row["component_id"] = min_doc_id
    return rows


def normalise_and_tokenise(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))


def benchmark_overlap(
    docs: list[dict], items: list[dict], ngram_size: int = 10
) -> list[dict]:
    item_ids_by_ngram: dict[tuple, set] = {}
    for item in items:
        if words := normalise_and_tokenise(item["text"]):
            for ngram in sliding_windows(words, min(ngram_size, len(words))):
                item_ids_by_ngram.setdefault(ngram, set()).add(item["item_id"])
    rows = []
    for doc in docs:
        words = normalise_and_tokenise(doc["text"])
        matched_ids = set()
        mask = [False] * len(words)
        for length in set(map(len, item_ids_by_ngram)):
            for start, ngram in enumerate(sliding_windows(words, length)):
                if ngram in item_ids_by_ngram:
                    mask[start : start + length] = [True] * length
                    matched_ids |= item_ids_by_ngram[ngram]
        overlap = {
            "n_words": len(words),
            "n_hit": sum(mask),
            "item_ids": sorted(map(str, matched_ids - {None})),
        }
        rows.append(
            {
                "doc_id": doc["doc_id"],
                **overlap,
                "kept": tuple(drop_marked(words, mask)),
            }
        )
    return rows


def compute_text_metrics(doc: dict) -> dict:
    words = tuple(split_words(doc["text"]))
    lines = [line for line in (doc["text"] or "").split("\n") if split_words(line)]
    n_repeat_words = sum(mark_repeated_windows([words], 3)[0])
    return {
        "doc_id": doc["doc_id"],
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in doc["text"] or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": n_repeat_words,
        "base_failed": len(words) < 50 or 100 * n_repeat_words > 50 * len(words),
    }


def longest_earlier_runs(sequences: list[Sequence]) -> list[list[int]]:
    """Return, for each position, the length of its longest match with an earlier suffix. None never matches."""
    suffixes_by_symbol: dict = {}
    lengths = [[0] * len(sequence) for sequence in sequences]
    for sequence, match_lengths in zip(sequences, lengths):
        for start, symbol in enumerate(sequence):
            for earlier_suffix in suffixes_by_symbol.setdefault(symbol, []):
                matches = [
                    a == b and a is not None
                    for a, b in zip(sequence[start:], earlier_suffix)
                ]
                match_lengths[start] = max(
                    match_lengths[start], [*matches, False].index(False)
                )
            suffixes_by_symbol[symbol].append(sequence[start:])
    return lengths


def line_removal(
    docs: list[dict], min_lines: int = 1, min_chars: int = 30
) -> list[dict]:
    """Deduplicate blocks of lines. Documents with the same id must not share a line, as ties are broken by hash."""
    keys = {(doc["doc_id"], doc["text"]) for doc in docs if doc["text"] is not None}
    keys = sorted(keys, key=lambda key: (key[0] is None, key[0] or 0))
    texts = [text.split("\n") for _, text in keys]
    results = {}
    for key, lines, match_lengths in zip(keys, texts, longest_earlier_runs(texts)):
        mask = [False] * len(lines)
        for start, length in enumerate(match_lengths):
            n_chars = sum(
                len(line.strip(" \t\x0b\x0c\r"))
                for line in lines[start : start + length]
            )
            if length >= min_lines and n_chars >= min_chars:
                mask[start : start + length] = [True] * length
        results[key] = {
            "text": "\n".join(drop_marked(lines, mask)),
            "n_lines": len(lines),
            "n_removed": sum(mask),
        }
    return [
        doc | results.get((doc["doc_id"], doc["text"]), {"n_lines": 0, "n_removed": 0})
        for doc in docs
    ]
