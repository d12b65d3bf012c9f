"""Synthetic test documents and single-machine reference implementations of the operators."""

import random
import re
import string
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow as pa

WHITESPACE = " \t\n\x0b\x0c\r"
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Column names that the operators use internally or in their output.
CONFLICTING_COLUMN_NAMES = """
    text_hash hash content kept score row key count seed position shard label rank phase n_words n_lines n_shingles
    component_id piece length offset turns part""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "É é İ ΟΔΟΣ 😀 joined too \x00 nul\x1f",
    "\n\nedges\n\n",
    "x" * 5000 + " " + "x" * 4999 + "y",
]


def generate_text(seed, num_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def apply_random_edits(text: str, num_edits: int, seed) -> str:
    rng, tokens = random.Random(seed), text.split()
    for _ in range(num_edits):
        tokens[rng.randrange(len(tokens))] = f"edit{rng.randrange(10**6)}"
    return " ".join(tokens)


def make_doc_rows(texts, seed=0) -> list[tuple]:
    """Build rows with random IDs for ``texts`` and the edge cases, plus a duplicate row and a row with a null ID."""
    texts = [*texts, *EDGE_CASE_TEXTS]
    rows = list(
        zip(random.Random(seed).sample(range(-5, 5 * len(texts)), len(texts)), texts)
    )
    return [*rows, rows[0], (None, texts[1])]


def drop_null_ids(rows) -> list[tuple[int, str]]:
    return [(doc_id, text or "") for doc_id, text in rows if doc_id is not None]


def make_df_with_conflicting_columns(spark, columns: dict[str, pa.Array]):
    """Build a multi-partition DataFrame with an extra column for each name in ``CONFLICTING_COLUMN_NAMES``."""
    filler = pa.array(["other"] * len(next(iter(columns.values()))), pa.string())
    return spark.createDataFrame(
        pa.table(columns | dict.fromkeys(CONFLICTING_COLUMN_NAMES, filler))
    ).repartition(3)


def make_docs_df(spark, rows):
    ids = [row[0] for row in rows]
    texts = [row[1] for row in rows]
    return make_df_with_conflicting_columns(
        spark,
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())},
    )


def words(text: str) -> list[str]:
    return re.findall(f"[^{WHITESPACE}]+", text)


def lower(text: str) -> str:
    return text.translate(_ASCII_LOWER)


def find_connected_components(nodes, edges) -> dict:
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in nodes}


def find_exact_duplicate_groups(rows) -> list[tuple]:
    """Group identical texts, ignoring whitespace, and return ``(doc_id, keep_id, group_size)`` rows."""
    groups = defaultdict(list)
    for doc_id, text in drop_null_ids(rows):
        groups["".join(words(text))].append((-len(text), doc_id))
    return [
        (doc_id, min(group)[1], len(group))
        for group in groups.values()
        for _, doc_id in group
    ]


def find_jaccard_groups(rows, percent: int = 80, shingle_size: int = 5) -> list[tuple]:
    """Group texts by Jaccard similarity and return ``(doc_id, n_shingles, component_id, n_links)`` rows."""
    shingles = {}
    for doc_id, text in drop_null_ids(rows):
        tokens = words(lower(text))
        shingles[doc_id] = {
            tuple(tokens[i : i + shingle_size])
            for i in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        }
    edges = [
        (left, right)
        for left, right in combinations(shingles, 2)
        if shingles[left]
        and 100 * len(shingles[left] & shingles[right])
        >= percent * len(shingles[left] | shingles[right])
    ]
    roots = find_connected_components(shingles, edges)
    row_counts = Counter(doc_id for doc_id, _ in rows)
    link_counts = Counter(
        {doc_id: row_counts[doc_id] - 1 for doc_id in shingles if shingles[doc_id]}
    )
    for left, right in edges:
        link_counts.update({left: row_counts[right], right: row_counts[left]})
    return [
        (doc_id, len(shingles[doc_id]), roots[doc_id], link_counts[doc_id])
        for doc_id, _ in drop_null_ids(rows)
    ]


def remove_repeated_ngrams(rows, n: int = 35) -> list[tuple]:
    """Remove words in repeated n-grams and return each ``doc_id``, original word count and remaining words."""
    tokenized = [(doc_id, words(text)) for doc_id, text in drop_null_ids(rows)]
    counts = Counter(
        tuple(tokens[i : i + n])
        for _, tokens in tokenized
        for i in range(len(tokens) - n + 1)
    )
    result = []
    for doc_id, tokens in tokenized:
        starts = [i for i in range(len(tokens)) if counts[tuple(tokens[i : i + n])] > 1]
        covered = {start + offset for start in starts for offset in range(n)}
        result.append(
            (
                doc_id,
                len(tokens),
                [word for i, word in enumerate(tokens) if i not in covered],
            )
        )
    return result


def remove_common_lines(rows, min_documents: int, keep_first: bool) -> list[tuple]:
    """Remove common lines and return each ``doc_id``, ``n_lines``, ``n_dropped`` and remaining text."""
    line_index = defaultdict(set)
    for doc_id, text in drop_null_ids(rows):
        for position, line in enumerate(text.split("\n")):
            line_index[lower(line.strip(WHITESPACE))].add((doc_id, position))
    common = [
        sorted(locations)
        for key, locations in line_index.items()
        if key and len(dict(locations)) >= min_documents
    ]
    dropped = {location for locations in common for location in locations[keep_first:]}
    result = []
    for doc_id, text in drop_null_ids(rows):
        lines = text.split("\n")
        kept_lines = [
            line
            for position, line in enumerate(lines)
            if (doc_id, position) not in dropped
        ]
        result.append(
            (doc_id, len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines))
        )
    return result
