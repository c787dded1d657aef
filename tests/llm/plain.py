"""Pure-Python reference implementations of the operators, written for clarity rather than speed."""

import re
from collections import Counter, defaultdict
from itertools import groupby

import xxhash


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def windows(sequence, width: int) -> list:
    return [
        sequence[start : start + width] for start in range(len(sequence) - width + 1)
    ]


def covered_positions(flags, width: int) -> set[int]:
    return {
        pos
        for start, flag in enumerate(flags)
        if flag
        for pos in range(start, start + width)
    }


def fingerprint(text: str | None) -> int:
    tokens = words(lower(text))
    shingles = windows(tokens, min(3, len(tokens))) if tokens else []
    bits = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0"
        + "".join(str(int(2 * column.count("1") > len(bits))) for column in zip(*bits)),
        2,
    )


def connected_components(nodes: set[int], has_edge) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    labels = {}
    for root in sorted(nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in labels:
                labels[node] = root
                stack += [
                    other
                    for other in nodes
                    if other not in labels and has_edge(node, other)
                ]
    return labels


def simhash_groups(docs: list[dict]) -> list[dict]:
    fingerprints = [fingerprint(row["text"]) for row in docs]
    components = connected_components(
        set(fingerprints), lambda a, b: (a ^ b).bit_count() <= 2
    )
    ids = defaultdict(list)
    for row, fp in zip(docs, fingerprints):
        ids[components[fp]] += [row["doc_id"]] * (row["doc_id"] is not None)
    return [
        {
            "doc_id": row["doc_id"],
            "fingerprint": f"{fp:016x}",
            "component_id": min(ids[components[fp]], default=None),
        }
        for row, fp in zip(docs, fingerprints)
    ]


def quality(docs: list[dict]) -> list[dict]:
    def normalize(line: str) -> str:
        return re.sub("[0-9]+", "0", "".join(words(line)).lower())

    texts_by_host = defaultdict(set)
    texts_by_line = defaultdict(set)
    for row in docs:
        for line in filter(words, (row["text"] or "").split("\n")):
            texts_by_host[row["source"]].add(row["text"])
            texts_by_line[row["source"], normalize(line)].add(row["text"])
    results = []
    for row in docs:
        text, host = row["text"] or "", row["source"]
        tokens, lines = tuple(words(text)), text.split("\n")
        nonblank_lines, trigram_counts = list(filter(words, lines)), Counter(
            windows(tokens, 3)
        )
        threshold = min(max(4, 0.01 * len(texts_by_host[host])), 1000)
        cleaned_text = "\n".join(
            line
            for line in lines
            if len(texts_by_line[host, normalize(line)]) <= threshold
        )
        n_repeat_words = len(
            covered_positions(
                [trigram_counts[window] > 1 for window in windows(tokens, 3)], 3
            )
        )
        failed = len(tokens) < 50 or 100 * n_repeat_words > 50 * len(tokens)
        results.append(
            {
                "doc_id": row["doc_id"],
                "n_words": len(tokens),
                "word_chars": len("".join(tokens)),
                "n_symbols": sum(character in "#*$%&|<>" for character in text),
                "n_dup_lines": len(nonblank_lines) - len(set(nonblank_lines)),
                "n_repeat_words": n_repeat_words,
                "base_failed": failed,
                "kept": not failed
                and 2 * len("".join(words(cleaned_text))) >= len("".join(tokens)),
                "text": row["text"] and cleaned_text,
            }
        )
    return results


def line_dedup(
    docs: list[dict], min_chars: int = 40, min_documents: int = 5
) -> list[dict]:
    def normalize(line: str) -> str:
        return lower(line.strip(" \t\n\v\f\r"))

    ids = [float("-inf") if row["doc_id"] is None else row["doc_id"] for row in docs]
    ids_by_line = defaultdict(set)
    for doc_id, row in zip(ids, docs):
        for line in (row["text"] or "").split("\n"):
            ids_by_line[normalize(line)].add(doc_id)
    duplicate_lines = [
        line
        for line in ids_by_line
        if len(line) >= min_chars and len(ids_by_line[line]) >= min_documents
    ]
    max_id_by_line = {line: max(ids_by_line[line]) for line in duplicate_lines}
    results = []
    for doc_id, row in zip(ids, docs):
        lines = (row["text"] or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if max_id_by_line.get(normalize(line), doc_id) == doc_id
        ]
        counts = {"n_lines": len(lines), "n_dropped": len(lines) - len(kept_lines)}
        results.append(
            {
                "doc_id": row["doc_id"],
                **counts,
                "text": row["text"] and "\n".join(kept_lines),
            }
        )
    return results


def contamination(
    docs: list[dict], benchmark: list[dict], width: int = 13
) -> list[dict]:
    word_pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    ngram_index = defaultdict(set)
    for item in benchmark:
        if tokens := tuple(word_pattern.findall(lower(item["text"]))):
            for window in windows(tokens, min(width, len(tokens))):
                ngram_index[window].add(item["item_id"])
    results = []
    for row in docs:
        matches = list(word_pattern.finditer(lower(row["text"])))
        hit_positions = set()
        item_ids = set()
        text = row["text"]
        for length in set(map(len, ngram_index)):
            doc_windows = windows(tuple(match[0] for match in matches), length)
            hit_positions |= covered_positions(
                [window in ngram_index for window in doc_windows], length
            )
            item_ids |= {
                str(item)
                for window in doc_windows
                for item in ngram_index.get(window, ())
                if item is not None
            }
        for is_hit, run in groupby(
            reversed(range(len(matches))), hit_positions.__contains__
        ):
            if is_hit and (positions := list(run)):
                text = (
                    text[: matches[positions[-1]].start()]
                    + text[matches[positions[0]].end() :]
                )
        counts = {
            "n_words": len(matches),
            "n_hit": len(hit_positions),
            "item_ids": sorted(item_ids),
        }
        result = {
            "contaminated": bool(hit_positions)
            and 20 * len(hit_positions) >= len(matches),
            "text": text,
        }
        results.append({"doc_id": row["doc_id"], **counts, **result})
    return results


def best_segmentation(text: str, pieces: dict[str, float]) -> tuple[float, int]:
    """Return (cost, token count) for the minimum-cost segmentation, breaking ties by fewest tokens."""
    costs = {bytes([byte]): 10 - min(pieces.values()) for byte in range(256)}
    costs |= {piece.encode(): -score for piece, score in pieces.items()}
    data = text.encode()
    max_piece_len = max(map(len, costs))
    best = [(0.0, 0)]
    for end in range(1, len(data) + 1):
        starts = [
            start
            for start in range(max(end - max_piece_len, 0), end)
            if data[start:end] in costs
        ]
        best.append(
            min(
                (best[start][0] + costs[data[start:end]], best[start][1] + 1)
                for start in starts
            )
        )
    return best[-1]


def window_dedup(docs: list[dict], width: int = 13) -> list[dict]:
    ids = [float("inf") if row["doc_id"] is None else row["doc_id"] for row in docs]
    min_id_by_window = {}
    for doc_id, row in zip(ids, docs):
        for window in windows(tuple(words(row["text"])), width):
            min_id_by_window[window] = min(doc_id, min_id_by_window.get(window, doc_id))
    results = []
    for doc_id, row in zip(ids, docs):
        tokens = tuple(words(row["text"]))
        removed = covered_positions(
            [min_id_by_window[window] < doc_id for window in windows(tokens, width)],
            width,
        )
        kept_text = " ".join(
            word for pos, word in enumerate(tokens) if pos not in removed
        )
        results.append(
            {
                "doc_id": row["doc_id"],
                "n_words": len(tokens),
                "n_removed": len(removed),
                "text": kept_text,
            }
        )
    return results


def byte_dedup(docs: list[dict], width: int = 400) -> list[dict]:
    texts = [(row["text"] or "").encode() for row in docs]
    hashes = [
        [xxhash.xxh3_128_intdigest(window) for window in windows(text, width)]
        for text in texts
    ]
    hash_counts = Counter(
        window_hash for doc_hashes in hashes for window_hash in doc_hashes
    )
    results = []
    for row, text, doc_hashes in zip(docs, texts, hashes):
        removal_mask = bytearray(len(text))
        for start in (
            start
            for start, window_hash in enumerate(doc_hashes)
            if hash_counts[window_hash] > 1
        ):
            removal_mask[start : start + width] = b"\1" * width
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\1+", removal_mask)
        ]
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        counts = {"n_bytes": len(text), "n_removed": sum(removal_mask)}
        results.append(
            {"doc_id": row["doc_id"], **counts, "spans": spans, "kept": kept_bytes}
        )
    return results
